"""Small configuration tables defined in code, such as templates or weights."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_inline_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Inline ``rows`` in the query plan; a plain list would be read through Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
