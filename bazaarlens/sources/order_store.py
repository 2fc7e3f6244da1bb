"""Incrementally upsert newly landed exports into a persisted orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.parsing import parse_timestamp
from bazaarlens.functions.times import month_start
from bazaarlens.runtime.scratch import materialize
from bazaarlens.schemas import BATCH_TABLES
from bazaarlens.sources.csv_exports import CsvExports
from bazaarlens.sources.stored_table import StoredTable

_ORDER_COLUMNS = BATCH_TABLES["shop_orders"]

# New and updated orders are mostly recent, so a merge rewrites few monthly partitions. An order
# stays in its original partition, even if a later export changes its purchase time.
_PARTITION_MONTH_COLUMN = "filed_month"


def _purchase_month() -> Column:
    return month_start(parse_timestamp(PURCHASE_TIME_COL))


def get_latest_order_records(exports: CsvExports) -> DataFrame:
    """Return the latest record per order, by landing time, then file id, then record number."""
    version_columns = ("landed_at", "file_id", "record_no")
    details = struct(
        *[name for name in _ORDER_COLUMNS if name != "order_id"],
        col("file_id").alias("source_file_id"),
        col("landed_at").alias("source_landed_at"),
    )
    return (
        exports.select("shop_orders", _ORDER_COLUMNS, origin=version_columns)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(max_by(details, struct(*version_columns)).alias("details"))
        .select("order_id", "details.*")
    )


def _detect_changes(target_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that are new orders or come from a later file than the stored row."""
    version = struct("source_landed_at", "source_file_id")
    stored_versions = target_df.join(updates, "order_id", "left_semi").select(
        "order_id", version.alias("stored_version"), _PARTITION_MONTH_COLUMN
    )
    is_new = col("stored_version").isNull()
    changes = (
        updates.join(stored_versions, "order_id", "left")
        .filter(is_new | (version > col("stored_version")))
        .withColumn(
            _PARTITION_MONTH_COLUMN,
            when(is_new, _purchase_month()).otherwise(col(_PARTITION_MONTH_COLUMN)),
        )
        .drop("stored_version")
    )
    return materialize(changes, "order-changes")


def _apply_changes(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = target_df.join(changes, "order_id", "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True)


def upsert_orders(
    path: str, initial_orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates``, the latest record per order, into the table at ``path`` and return it.

    The first run seeds the table from ``initial_orders`` with the updates applied. Each row tracks
    its source file, so later runs can reprocess files or load them out of order.
    """
    updates = materialize(updates, "order-records")
    schema_template = updates.withColumn(_PARTITION_MONTH_COLUMN, _purchase_month())
    table = StoredTable(
        initial_orders.sparkSession,
        path,
        schema_template.schema,
        _PARTITION_MONTH_COLUMN,
    )
    if table.is_seeded():
        table.recover()
        changes = _detect_changes(table.read(), updates)
        table.replace_partitions(_apply_changes(table.partitions_of(changes), changes))
    else:
        table.seed(
            _apply_changes(initial_orders, updates).withColumn(
                _PARTITION_MONTH_COLUMN, _purchase_month()
            )
        )
    return table.read()
