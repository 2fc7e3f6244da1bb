"""Schema inference from a full scan rather than a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, get, lit, when

from bazaarlens.functions.parsing import parse_as

_NUMBER_TYPES = ("int", "bigint", "double")


def infer_column_types(cells: DataFrame) -> DataFrame:
    """Infer each column's narrowest compatible type: int, bigint, double, timestamp or string.

    ``cells`` has ``table_name``, ``column_name`` and ``text``. Each value is ranked by its narrowest
    type. Numeric types widen to the highest rank; any other mix of types falls back to string.
    """
    candidate_types = [*_NUMBER_TYPES, "timestamp_ntz", "string"]
    type_rank = coalesce(
        *[
            when(parse_as("text", dtype).isNotNull(), type_rank)
            for type_rank, dtype in enumerate(candidate_types)
        ]
    )
    timestamp_rank = candidate_types.index("timestamp_ntz")
    min_rank, max_rank = F.min("rank"), F.max("rank")
    inferred_type = (
        when(max_rank < timestamp_rank, get(lit(list(_NUMBER_TYPES)), max_rank))
        .when((min_rank == timestamp_rank) & (max_rank == timestamp_rank), "timestamp")
        .otherwise("string")
    )
    return (
        cells.withColumn("rank", type_rank)
        .groupBy("table_name", "column_name")
        .agg(inferred_type.alias("inferred_type"), count("rank").alias("value_count"))
    )
