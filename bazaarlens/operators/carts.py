"""Convert shopping carts to order events. Lines with ``qty`` <= 0 are treated as removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
)

from bazaarlens.functions.money import to_amount, to_cents
from bazaarlens.functions.times import format_timestamp
from bazaarlens.schemas import LIST_SEPARATOR, ORDER_EVENT

LIVE_ORDER_PREFIX = "order_rt_"
LINES_PER_BLOCK = 4096

_CHECKOUT_FORM_COLUMNS = (
    "customer_id",
    "customer_city",
    "payment_type",
    "freight_value",
    "checked_out_at",
)
_LIST_COLUMNS = ("product_id", "product_category_name")


def cart_totals(cart_lines: DataFrame, unit_freight: float = 12.5) -> DataFrame:
    """Compute units, subtotal, estimated freight and total per cart. Emptied carts get zeros."""
    quantity = greatest("qty", lit(0))
    units = F.sum(quantity)
    subtotal = F.sum(to_cents("price") * quantity)
    freight = units * to_cents(lit(unit_freight))
    return cart_lines.groupBy("cart_id").agg(
        units.alias("units"),
        to_amount(subtotal).alias("subtotal"),
        to_amount(freight).alias("estimated_freight"),
        to_amount(subtotal + freight).alias("total"),
    )


def _merge_lines(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate each group of consecutive cart lines into one row with the same columns."""
    merged = lines.groupBy(*keys).agg(
        F.max("line_no").alias("line_no"),
        sort_array(collect_list(struct("line_no", *_LIST_COLUMNS))).alias("entries"),
        F.sum("cents").alias("cents"),
        max_by("form", "line_no").alias("form"),
    )
    list_exprs = {
        name: array_join(f"entries.{name}", LIST_SEPARATOR, "")
        for name in _LIST_COLUMNS
    }
    return merged.withColumns(list_exprs).select(*lines.columns)


def checkout_carts(cart_lines: DataFrame) -> DataFrame:
    """Build one order request per non-empty, checked-out cart.

    Products and categories are listed in line order, ``price`` is the subtotal, and the checkout
    fields come from the last line. Very large carts are pre-aggregated in blocks of consecutive
    lines to avoid skew; typical carts fit in the first block and are shuffled only once.
    """
    lines = cart_lines.filter(
        (col("qty") > 0) & col("checked_out_at").isNotNull()
    ).select(
        "cart_id",
        "line_no",
        *_LIST_COLUMNS,
        (to_cents("price") * col("qty")).alias("cents"),
        struct(*_CHECKOUT_FORM_COLUMNS).alias("form"),
    )
    in_first_block = col("line_no").between(0, LINES_PER_BLOCK - 1)
    block_id = floor(col("line_no") / LINES_PER_BLOCK)
    overflow_blocks = _merge_lines(lines.filter(~in_first_block), "cart_id", block_id)
    carts = _merge_lines(
        lines.filter(in_first_block).unionByName(overflow_blocks), "cart_id"
    )
    return carts.select(
        "cart_id", *_LIST_COLUMNS, to_amount("cents").alias("price"), "form.*"
    )


def build_order_events(checkouts: DataFrame) -> DataFrame:
    """Build a ten-field order event per checkout. Payment is the subtotal plus quoted freight."""
    return checkouts.withColumns(
        {
            "order_id": concat(lit(LIVE_ORDER_PREFIX), "cart_id"),
            "order_purchase_timestamp": format_timestamp("checked_out_at"),
            "payment_value": to_amount(to_cents("price") + to_cents("freight_value")),
        }
    ).select(*ORDER_EVENT)
