"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bazaarlens import schemas
from bazaarlens.operators.cleaning import parse_text_columns

TABLES = {
    **schemas.BATCH_TABLES,
    "csv_files": schemas.CSV_FILES,
    "cart_lines": schemas.CART_LINES,
    "order_messages": schemas.ORDER_MESSAGES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named marketplace schema; missing columns are null."""
    records = list(records)
    assert all(set(record) <= set(TABLES[name]) for record in records)
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, columns: str, *values: tuple) -> DataFrame:
    """Build a typed marketplace DataFrame with ``values`` in ``columns`` and nulls elsewhere."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    raw_df = spark.createDataFrame(
        arrow_table(name, records), schemas.to_ddl(TABLES[name])
    )
    return parse_text_columns(raw_df, name)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all marketplace tables to ``output_dir`` as Parquet; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def append_messages(source_dir: Path, messages: pa.Table | Iterable[Mapping]) -> str:
    """Append one Parquet file of messages to the message log in ``source_dir``."""
    log_dir = source_dir / "order_messages.parquet"
    log_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(messages, pa.Table):
        messages = arrow_table("order_messages", messages)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(messages, source_dir / file_name)
    (source_dir / file_name).rename(log_dir / file_name)
    return str(source_dir)


def message(message_id: int, received_at: str, **fields) -> dict:
    """Build a message record with ``fields`` serialized as its JSON payload."""
    return {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received_at),
        "payload": json.dumps(fields).encode(),
    }


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, nulls first."""
    return sorted(rows(df, *columns), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query, including order if it is sorted."""
    with create_duckdb_views(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        is_sorted = re.search(r"^ORDER BY", sql, re.MULTILINE) is not None
        assert_same_rows(rows(df), expected.fetchall(), ordered=is_sorted)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    attempts = map(jvm_context.statusStore().lastStageAttempt, stage_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]


def brute_force_auc(labels, scores) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels, scores = np.asarray(labels, dtype=bool), np.asarray(scores, dtype=float)
    negatives = scores[~labels]
    return (
        float(
            np.mean([np.mean(np.sign(score - negatives)) for score in scores[labels]])
            + 1
        )
        / 2
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
