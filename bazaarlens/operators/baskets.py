"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, struct, zeroifnull

from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import materialize

PRODUCTS_PER_BLOCK = 256


def _with_basket_stats(basket_items: DataFrame, basket_sizes: DataFrame) -> DataFrame:
    """Add the basket's ``size``, and the product's number of ``orders`` and ``largest`` basket."""
    items_with_size = join_dimension(basket_items, basket_sizes, "order_id")
    product_stats = items_with_size.groupBy("product_id").agg(
        count("*").alias("orders"), F.max(struct("size", "order_id")).alias("largest")
    )
    product_stats = materialize(product_stats, "basket-products")
    return join_dimension(
        items_with_size, product_stats, "product_id", keys_from=basket_items
    )


def _candidate_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences of products ``a`` and ``b``, excluding each product's largest basket.

    The self-join is salted by block to spread a large basket's pairs across tasks.
    """
    candidate_items = basket_items.filter("order_id != largest.order_id").select(
        "order_id",
        ceil(col("size") / PRODUCTS_PER_BLOCK).alias("blocks"),
        struct("product_id", "orders", "largest").alias("product"),
    )
    left = candidate_items.selectExpr(
        "order_id", "pmod(xxhash64(product), blocks) block", "product AS a"
    )
    right = candidate_items.selectExpr(
        "order_id", "explode(sequence(0, blocks - 1)) block", "product AS b"
    )
    pairs = left.join(right, ["order_id", "block"]).filter(
        "a.product_id < b.product_id"
    )
    return pairs.groupBy("a", "b").count()


def products_bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift.

    Every such pair shares a basket that is neither product's largest, so each product is pruned
    from its largest basket before pair generation. A single huge order then generates no pairs,
    and a second generates only pairs that are in the result. Of the pruned baskets, a pair can
    share only the smaller of its products' two largest; a lookup adds that one back to the count.
    """
    basket_items = materialize(
        items.select("order_id", "product_id").dropna().distinct(), "baskets"
    )
    basket_sizes = materialize(
        basket_items.groupBy("order_id").agg(count("*").alias("size")), "basket-sizes"
    )
    lookup_keys = {
        "order_id": expr("least(a.largest, b.largest).order_id"),
        "product_id": expr("if(a.largest < b.largest, b.product_id, a.product_id)"),
    }
    return (
        _candidate_pairs(_with_basket_stats(basket_items, basket_sizes))
        .withColumns(lookup_keys)
        .join(basket_items.withColumn("held", lit(1)), list(lookup_keys), "left")
        .withColumn("pair_orders", col("count") + zeroifnull("held"))
        .filter("pair_orders >= 2")
        .selectExpr(
            "a.product_id AS product_a",
            "b.product_id AS product_b",
            "pair_orders",
            "a.orders AS orders_a",
            "b.orders AS orders_b",
            "pair_orders / a.orders AS confidence_a_to_b",
            "pair_orders / b.orders AS confidence_b_to_a",
            f"pair_orders * {basket_sizes.count()}D / (double(a.orders) * b.orders) AS lift",
        )
    )
