"""Window-style calculations: lags, percentages of totals, mean filters, running sums, medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    nullifzero,
    spark_partition_id,
    struct,
    to_json,
)

from bazaarlens.functions.aggregates import percentage
from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import materialize


def lag_by_period(value: str, period: str, *partition_cols: str) -> Column:
    """Return ``value`` from the previous observed period in the partition; null periods sort first.

    Expects one row per partition key and period, which bounds window size by the number of periods.
    """
    return lag(value).over(Window.partitionBy(*partition_cols).orderBy(period))


def percent_of_total(value: str, *partition_cols: str, places: int = 2) -> Column:
    """Return each row's percentage of the total. Intended for small summaries, e.g. by category."""
    return percentage(
        value, F.sum(value).over(Window.partitionBy(*partition_cols)), places
    )


def filter_above_mean(df: DataFrame, value: str) -> DataFrame:
    """Return rows where the integer column ``value`` is strictly greater than its exact mean.

    The mean is a scalar subquery rather than a window, which would move all rows to one partition.
    An integer exceeds the mean if and only if it exceeds the floor of the mean.
    """
    floor_of_mean = expr("(total - pmod(total, n)) div n")
    totals = df.agg(F.sum(value).alias("total"), nullifzero(count(value)).alias("n"))
    return df.filter(col(value) > totals.select(floor_of_mean).scalar())


def with_preceding_sum(
    df: DataFrame,
    into: str,
    value: Column,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add column ``into`` with the running sum of ``value`` per group, excluding the current row.

    A plain window would sort an entire group in one task. To support groups of any size, the rows
    are range-partitioned, and each partition's running sum is offset by the totals of the preceding
    partitions. ``order_by`` must be unique within a group, and ``groups`` must not contain nulls.
    """
    # Range boundaries are sampled, so materialize the partition ids to keep both reads consistent.
    partitioned = materialize(
        df.repartitionByRange(*groups, *order_by).withColumns(
            {"_range": spark_partition_id(), "_value": value}
        ),
        "ranges",
    )
    range_key = [*groups, "_range"]

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("_value").over(preceding_window), lit(0))

    offsets = (
        partitioned.groupBy(*range_key)
        .agg(F.sum("_value").alias("_value"))
        .select(*range_key, sum_preceding(groups, ["_range"]).alias("_offset"))
    )
    return (
        partitioned.join(offsets, range_key)
        .withColumn(into, col("_offset") + sum_preceding(range_key, order_by))
        .select(*df.columns, into)
    )


def lower_medians(
    df: DataFrame, groups: Sequence[str], value: str, weight: Column | None = None
) -> DataFrame:
    """Compute the exact lower median of ``value`` per group, for groups of any size.

    ``weight`` is an optional frequency weight for each row.
    """
    total_weight = count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*groups, value).agg(total_weight.alias("_rows"))
    ranked = with_preceding_sum(counts, "_below", col("_rows"), [value], groups)
    ranked = materialize(ranked.withColumn("_group", to_json(struct(*groups))), "ranks")
    totals = ranked.groupBy("_group").agg(F.sum("_rows").alias("_total"))
    lower_half = join_dimension(ranked, totals, "_group", "inner").filter(
        "2 * _below < _total"
    )
    return lower_half.groupBy(*groups).agg(F.max(value).alias(value))
