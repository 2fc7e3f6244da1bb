"""Seller performance metrics. Volume is skewed, so each seller's rows are spread across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from bazaarlens.functions.aggregates import decimal_mean, rounded_ratio
from bazaarlens.functions.delivery import is_delivered, is_late
from bazaarlens.functions.money import multiply_cents, sum_amount, sum_cents, to_amount
from bazaarlens.operators.joins import HotKeys, detect_hot_keys, join_dimension
from bazaarlens.operators.windows import filter_above_mean
from bazaarlens.runtime.scratch import materialize
from bazaarlens.runtime.sizing import fits_broadcast

# Up to this many reviews per sale, a direct join is cheaper than pre-aggregation. Both are exact.
MAX_PAIRS_PER_SALE = 3


def top_sellers_by_state(
    items: DataFrame, sellers: DataFrame, n: int = 3, cents: str | None = None
) -> DataFrame:
    """Return the top ``n`` sellers by item revenue in each state, breaking ties by lowest id.

    The rank filter lets each task keep only ``n`` rows per state before the final shuffle. If
    ``items`` is pre-aggregated, ``cents`` names the column containing its price totals in cents.
    """
    revenue = to_amount(F.sum(cents)) if cents else sum_amount("price")
    rank_window = Window.partitionBy("seller_state").orderBy(
        desc("revenue"), "seller_id"
    )
    return (
        items.groupBy("seller_id")
        .agg(revenue.alias("revenue"))
        .join(sellers, "seller_id")
        .select("seller_state", "seller_id", "revenue")
        .withColumn("ranking", row_number().over(rank_window))
        .filter(col("ranking") <= n)
    )


def _null_safe_seller_key() -> Column:
    """Build a non-null join key so that joins retain rows with a null ``seller_id``."""
    return concat_ws(":", lit(""), "seller_id").alias("seller")


def hot_sales(items: DataFrame) -> HotKeys | None:
    """Detect hot order and seller keys from one sample, for reuse across joins.

    Returns ``None`` without sampling if ``items`` is small enough to broadcast.
    """
    if fits_broadcast(items):
        return None
    return detect_hot_keys(
        items.select("order_id", _null_safe_seller_key()), "order_id", "seller"
    )


def _reviewed_seller_totals(
    items: DataFrame, reviews: DataFrame, hot: HotKeys | None
) -> DataFrame:
    """Compute per-seller totals over all order-review pairs without a fan-out join."""
    review_stats = reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        F.sum("review_score").alias("score_total"),
        count("review_score").alias("score_count"),
    )
    return (
        join_dimension(items, review_stats, "order_id", "inner", hot=hot)
        .groupBy("seller_id", *review_stats.columns)
        .agg(sum_cents("price").alias("cents"))
        .groupBy("seller_id", _null_safe_seller_key())
        .agg(
            count("*").alias("order_count"),
            F.sum(col("review_rows").cast("double")).alias("pairs"),
            F.sum(multiply_cents("cents", "review_rows")).alias("cents"),
            rounded_ratio(F.sum("score_total"), F.sum("score_count")).alias(
                "avg_review"
            ),
        )
    )


def _count_distinct_reviews_by_join(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    seller_reviews = sales.join(reviews, "order_id")
    return seller_reviews.groupBy("seller").agg(
        count_distinct("review_id").alias("review_count")
    )


def _count_distinct_reviews_preaggregated(
    sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count distinct review ids per ``seller`` without generating every seller-review pair.

    Each review id is assigned a primary order (``home``): the one of its orders with the most
    sellers. An order's primary reviews are aggregated into one row. Its secondary reviews are
    aggregated into one row per set of orders they appear on, identified by a checksum of that set
    (``guest_set``).
    """
    seller_counts = sales.groupBy("order_id").agg(count("*").alias("sellers"))
    reviews = reviews.select("order_id", "review_id").dropna()
    order_reviews = join_dimension(
        reviews, seller_counts, "order_id", "inner"
    ).distinct()
    checksum = [bit_xor(xxhash64(lit(seed), "order_id")) for seed in range(2)]
    primary_orders = order_reviews.groupBy("review_id").agg(
        F.max(struct("sellers", "order_id"))["order_id"].alias("home"),
        struct(*checksum).alias("order_set"),
    )
    secondary_set = when(col("order_id") != col("home"), col("order_set")).alias(
        "guest_set"
    )
    assigned_reviews = join_dimension(
        order_reviews, primary_orders, "review_id", "inner", keys_from=reviews
    )
    review_counts = assigned_reviews.groupBy("order_id", "home", secondary_set).count()
    return (
        sales.join(review_counts, "order_id")
        .select("seller", "home", "guest_set", "count")
        .distinct()
        .groupBy("seller", "home")
        # For sellers on the primary order, its count already covers every review in the group.
        # For other sellers, sum the secondary counts.
        .agg(
            expr("coalesce(max(if(guest_set IS NULL, count, NULL)), sum(count)) AS ids")
        )
        .groupBy("seller")
        .agg(F.sum("ids").alias("review_count"))
    )


def high_revenue_low_rating_sellers(
    items: DataFrame,
    reviews: DataFrame,
    below: float = 4,
    min_reviews: int = 10,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return sellers with above-average revenue and a rounded mean score under ``below``.

    Sellers need at least ``min_reviews`` distinct reviews. Revenue is weighted by review count:
    an order with three review rows counts three times and an unreviewed order is excluded.
    ``seller_scorecard`` counts each order once instead. Pass the result of ``hot_sales`` as
    ``hot`` to avoid resampling the items.
    """
    totals = materialize(_reviewed_seller_totals(items, reviews, hot), "seller-totals")
    has_high_fanout = totals.agg(
        F.sum("pairs") > MAX_PAIRS_PER_SALE * F.sum("order_count")
    ).first()[0]
    candidates = filter_above_mean(totals, "cents").filter(col("avg_review") < below)

    item_keys = items.select(_null_safe_seller_key(), "order_id")
    sales = join_dimension(
        item_keys, candidates.select("seller"), "seller", "inner", hot=hot
    ).distinct()
    count_reviews = (
        _count_distinct_reviews_preaggregated
        if has_high_fanout
        else _count_distinct_reviews_by_join
    )
    revenue = to_amount("cents").alias("revenue")
    return (
        candidates.join(count_reviews(sales, reviews), "seller", "left")
        .fillna({"review_count": 0})
        .filter(col("review_count") >= min_reviews)
        .select("seller_id", "order_count", revenue, "review_count", "avg_review")
        .orderBy(desc("revenue"), "seller_id")
    )


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return revenue, order count, lateness and mean score per seller, counting each order once."""
    lateness = orders.filter(is_delivered()).select(
        "order_id", is_late().alias("is_late")
    )
    scores = reviews.groupBy("order_id").agg(
        decimal_mean("review_score").alias("score")
    )
    # Join first so that the aggregation by seller and order can reuse the joins' partitioning.
    enriched_items = join_dimension(
        join_dimension(items, lateness, "order_id"), scores, "order_id", keys_from=items
    )
    totals = (
        enriched_items.groupBy("seller_id", "order_id", "is_late", "score")
        .agg(sum_cents("price").alias("cents"))
        .groupBy("seller_id")
        .agg(
            to_amount(F.sum("cents")).alias("revenue"),
            count("*").alias("order_count"),
            count("is_late").alias("delivered_orders"),
            count_if("is_late").alias("late_orders"),
            avg("score").alias("avg_review"),
        )
    )
    return (
        sellers.select("seller_id", "seller_state")
        .join(totals, "seller_id", "left")
        .fillna(0, ["order_count", "delivered_orders", "late_orders"])
    )


def seller_reach_approx(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct orders and buyers per seller using bounded-size theta sketches.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes. It is exact below that
    cardinality and has about 1% error above it. Unlike a streaming HyperLogLog estimate, it depends
    only on the set of values, so duplicates and row order do not affect it.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash the ids first: sketches ignore empty strings, which are valid ids here.
        hashed_id = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_estimate(theta_sketch_agg(hashed_id, sketch_bits))

    customer_ids = customers.select("customer_id", "customer_unique_id")
    buyers = join_dimension(
        orders.select("order_id", "customer_id"), customer_ids, "customer_id", "inner"
    )
    sales = items.select("seller_id", "order_id").filter(col("seller_id").isNotNull())
    return (
        join_dimension(sales, buyers.drop("customer_id"), "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("item_count"),
            estimate_distinct("order_id").alias("approx_orders"),
            estimate_distinct("customer_unique_id").alias("approx_buyers"),
        )
    )
