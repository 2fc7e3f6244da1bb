"""Rule-based baseline that predicts a satisfied customer when delivery is on time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, zeroifnull

from bazaarlens.functions.delivery import DELIVERY_TIME_COL, ESTIMATED_DELIVERY_COL
from bazaarlens.functions.times import calendar_days, seconds_between


def score_by_punctuality(orders: DataFrame, cutoffs: Sequence[int] = (0,)) -> DataFrame:
    """Return one row per order and ``cutoff``, predicting 1 if ``days_early >= cutoff``.

    ``days_early`` and ``seconds_early`` serve as scores; both are 0 if either timestamp is null.
    """
    return orders.select(
        "*",
        zeroifnull(calendar_days(DELIVERY_TIME_COL, ESTIMATED_DELIVERY_COL)).alias(
            "days_early"
        ),
        zeroifnull(seconds_between(DELIVERY_TIME_COL, ESTIMATED_DELIVERY_COL)).alias(
            "seconds_early"
        ),
        explode(lit(list(cutoffs))).alias("cutoff"),
    ).withColumn("prediction", (col("days_early") >= col("cutoff")).cast("double"))
