"""Skew-resistant many-to-one joins.

Most operators avoid skew by pre-aggregating on the join key. ``join_dimension`` covers joins that
must preserve every row, such as the items of a best-selling product or the orders of one reseller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from bazaarlens.runtime.sizing import fits_broadcast

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
MAX_HOT_KEYS = 1000

HotKeys = Mapping[str, list]


def detect_hot_keys(
    df: DataFrame, *keys: str, min_shares: Mapping[str, float] | None = None
) -> dict[str, list]:
    """Return the hot values of each column in ``keys``, using a single shared sample.

    A value is hot if its share of the sample exceeds ``1 / MAX_HOT_KEYS``, so a column has at most
    ``MAX_HOT_KEYS`` hot values. ``min_shares`` raises the threshold for individual columns.
    """
    grouping_key = coalesce(*[when(grouping(key) == 0, lit(key)) for key in keys])
    counts = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupingSets([[], *[[key] for key in keys]], *keys)
        .agg(count("*").alias("rows"), grouping_key.alias("counted"))
        .filter(col("rows") > MIN_SAMPLED_ROWS)
        .orderBy(desc("rows"))
        .take(1 + len(keys) * MAX_HOT_KEYS)
    )
    # The largest count, counts[0], is the total sample size.
    hot_counts = [row for row in counts if row.rows * MAX_HOT_KEYS > counts[0].rows]
    if min_shares:
        hot_counts = [
            row
            for row in hot_counts
            if row.rows > min_shares.get(row.counted, 0) * counts[0].rows
        ]
    return {key: [row[key] for row in hot_counts if row.counted == key] for key in keys}


def _salted_join(
    df: DataFrame, dimension: DataFrame, key: str, how: str, hot: list
) -> DataFrame:
    if not hot:
        return df.join(dimension, key, how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(key).isin([value for value in hot if value is not None])
    # Salting by input partition id spreads even identical rows and is stable across task retries.
    salt = when(is_hot | col(key).isNull(), spark_partition_id() % num_salts).otherwise(
        0
    )
    dimension_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn("_salt", salt)
        .join(dimension.withColumn("_salt", dimension_salt), [key, "_salt"], how)
        .drop("_salt")
    )


def join_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    keys_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join several dimensions as in ``join_dimension``, sampling once for all hot keys.

    ``dimensions`` maps each join key to its dimension table.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"lookup supports left and inner joins, not {how}")
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    if shuffle_keys and hot is None:
        hot = detect_hot_keys(df if keys_from is None else keys_from, *shuffle_keys)
    for key, dimension in dimensions.items():
        if key in shuffle_keys:
            df = _salted_join(df, dimension, key, how, hot[key])
        else:
            df = df.join(broadcast(dimension), key, how)
    return df


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left- or inner-join ``df`` to ``dimension`` on ``key``, handling data skew.

    A small dimension is broadcast. Otherwise each hot key is salted across all shuffle partitions
    and its dimension row is replicated for every salt. Hot-key sampling affects only the plan,
    never the result. If ``df`` is expensive to compute, pass the source table of its keys as
    ``keys_from`` to sample that instead. To skip sampling, pass the result of ``detect_hot_keys``
    as ``hot``.
    """
    return join_dimensions(df, {key: dimension}, how, keys_from, hot)
