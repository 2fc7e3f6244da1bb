"""Data-quality reports. Each takes tables keyed by name and scans each column at most once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from bazaarlens.functions.aggregates import sum_or_zero
from bazaarlens.operators.cleaning import text_parsers
from bazaarlens.runtime.scratch import materialize

_COLUMN_METADATA_TYPE = "struct<column_name string, column_position int, data_type string, nullable boolean>"
_TABLE_METADATA_SCHEMA = (
    f"table_name string, column_count int, columns array<{_COLUMN_METADATA_TYPE}>"
)


class ForeignKey(NamedTuple):
    """A reference from column ``key`` in ``child`` to the column of the same name in ``parent``."""

    child: str
    key: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", "shop_customers"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_payments", "order_id", "shop_orders"),
    ForeignKey("order_reviews", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("products", "product_category_name", "category_translation"),
)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _rename_columns_by_position(rows: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, ..., as headers may contain dots or differ only in case."""
    return rows.toDF(*[f"c{position}" for position in range(len(rows.columns))])


def _summarize_tables(
    tables: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the one-row summaries of all tables, adding ``table_name`` and ``columns`` metadata."""

    def summarize_table(table_name: str, rows: DataFrame) -> DataFrame:
        columns = [
            {
                "column_name": field.name,
                "column_position": position,
                "data_type": field.dataType.simpleString(),
                "nullable": field.nullable,
            }
            for position, field in enumerate(rows.schema, start=1)
        ]
        # A single JSON literal keeps the query plan small, even for wide tables.
        metadata = {
            "table_name": table_name,
            "column_count": len(columns),
            "columns": columns,
        }
        return summarize(_rename_columns_by_position(rows)).withColumn(
            "table", lit(json.dumps(metadata))
        )

    summaries = _union_all(
        summarize_table(table_name, rows) for table_name, rows in tables.items()
    )
    return summaries.withColumn(
        "table", from_json("table", _TABLE_METADATA_SCHEMA)
    ).select("table.*", "*")


def _count_non_nulls(rows: DataFrame) -> DataFrame:
    counts_sql = ", ".join(f"count({name})" for name in rows.columns)
    return rows.selectExpr(
        "count(*) AS row_count", f"array({counts_sql}) AS value_counts"
    )


def _count_non_nulls_and_distinct_rows(rows: DataFrame) -> DataFrame:
    counts_sql = ", ".join(
        f"zeroifnull(sum(if({name} IS NULL, 0, count)))" for name in rows.columns
    )
    row_frequencies = rows.groupBy(*rows.columns).count()
    return row_frequencies.selectExpr(
        "zeroifnull(sum(count)) AS row_count",
        "count(*) AS distinct_count",
        f"array({counts_sql}) AS value_counts",
    )


def _extract_schemas(summaries: DataFrame) -> DataFrame:
    return summaries.select("table_name", inline("columns"))


def _extract_null_counts(summaries: DataFrame) -> DataFrame:
    null_count = col("row_count") - element_at("value_counts", col("column_position"))
    return (
        summaries.select("table_name", inline("columns"), "row_count", "value_counts")
        .withColumn("null_count", null_count)
        .drop("nullable", "value_counts")
    )


def _extract_duplicate_counts(summaries: DataFrame) -> DataFrame:
    return summaries.selectExpr(
        "table_name",
        "column_count",
        "row_count AS rows_before",
        "distinct_count AS rows_after",
    )


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, position, type and nullability of every column without reading data."""
    return _extract_schemas(
        _summarize_tables(tables, lambda rows: _count_non_nulls(rows.limit(0)))
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of every table."""
    return _summarize_tables(tables, _count_non_nulls).select(
        "table_name", "row_count", "column_count"
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts per column. Empty strings and NaN do not count as null."""
    return _extract_null_counts(_summarize_tables(tables, _count_non_nulls))


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row counts before and after full-row deduplication."""
    return _extract_duplicate_counts(
        _summarize_tables(tables, _count_non_nulls_and_distinct_rows)
    )


def quality_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the schema, null and duplicate profiles from a single scan, keyed by report name."""
    summaries = materialize(
        _summarize_tables(tables, _count_non_nulls_and_distinct_rows), "profile"
    )
    return {
        "schemas": _extract_schemas(summaries),
        "null_counts": _extract_null_counts(summaries),
        "duplicates": _extract_duplicate_counts(summaries),
    }


def cast_failure_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, parsed and unparseable values in each timestamp and score column."""

    def profile_table(table_name: str, rows: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                (count("*") - count(name)).alias("null_count"),
                count(parsed).alias("parsed_count"),
                (count(name) - count(parsed)).alias("failed_count"),
            )
            for name, parsed in text_parsers(table_name).items()
        ]
        return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return _union_all(
        profile_table(table_name, rows) for table_name, rows in tables.items()
    )


def join_coverage_report(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows an inner join would drop because of null or orphaned foreign keys.

    The keys of a parent and all its children are counted in one aggregation, without a join.
    Partial aggregation reduces a hot or null key to one row per task before the shuffle.
    """

    def compute_coverage(parent: str, key: str, children: list[str]) -> DataFrame:
        sides = {"parent_rows": parent} | {
            f"rows_{i}": name for i, name in enumerate(children)
        }
        tagged_keys = _union_all(
            tables[name].select(key, lit(side).alias("side"))
            for side, name in sides.items()
        )
        key_counts = tagged_keys.groupBy(key).agg(
            *[count_if(col("side") == side).alias(side) for side in sides]
        )
        is_null = col(key).isNull()
        is_orphan = ~is_null & (col("parent_rows") == 0)

        def build_child_stats(child: str, rows: Column) -> Column:
            return struct(
                lit(child).alias("child_table"),
                lit(key).alias("key_column"),
                lit(parent).alias("parent_table"),
                sum_or_zero(rows).alias("child_rows"),
                sum_or_zero(when(is_null, rows)).alias("null_key_rows"),
                sum_or_zero(when(is_orphan, rows)).alias("orphan_rows"),
                count_if(is_orphan & (rows > 0)).alias("orphan_keys"),
            )

        stats = [
            build_child_stats(child, col(f"rows_{i}"))
            for i, child in enumerate(children)
        ]
        return key_counts.agg(array(*stats).alias("report")).select(inline("report"))

    child_tables: dict[tuple[str, str], list[str]] = {}
    for child, key, parent in foreign_keys:
        child_tables.setdefault((parent, key), []).append(child)
    return _union_all(
        compute_coverage(*target, children) for target, children in child_tables.items()
    )
