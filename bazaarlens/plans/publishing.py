"""Publish reports for analysts as CSV directories or SQL views."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, zeroifnull

from bazaarlens.functions.delivery import (
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
)
from bazaarlens.functions.money import sum_amount
from bazaarlens.operators import catalog, customers, delivery, revenue, sellers
from bazaarlens.runtime.concurrency import run_concurrently
from bazaarlens.runtime.scratch import materialize, create_scratch_dir
from bazaarlens.schemas import BATCH_TABLES
from bazaarlens.sources.reports import write_report
from bazaarlens.sources.tables import Tables, register_views

# Column summed for each report's control total. Reports not listed here use ``revenue``.
_CONTROL_TOTAL_COLUMNS = {
    "above_average_customers": "total_spending",
    "customer_segments": "spending",
    "late_delivery_by_state": "late_orders",
    "review_by_delivery_speed": "total_orders",
}

_SHARED_COLUMNS = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        PURCHASE_TIME_COL,
        DELIVERY_TIME_COL,
        ESTIMATED_DELIVERY_COL,
    ),
    "shop_customers": ("customer_id", "customer_unique_id", "customer_state"),
    "order_items": ("order_id", "product_id", "seller_id", "price"),
    "order_reviews": ("order_id", "review_id", "review_score"),
}

LEADING_SELLERS_SQL = """
SELECT leader.seller_state, leader.seller_id, seller.seller_city, leader.revenue, state.late_rate
FROM top_sellers_by_state AS leader
JOIN sellers AS seller ON seller.seller_id = leader.seller_id
LEFT JOIN late_delivery_by_state AS state ON state.customer_state = leader.seller_state
WHERE leader.ranking = 1
"""


def _get_report_builders(
    tables: Tables,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
    together: bool = False,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the ten reports, applying ``persist`` to their shared inputs.

    If ``together`` is true, also precompute shared samples and aggregates that are not worth the
    cost for a single report.
    """
    load_tasks = {
        name: partial(persist, tables.typed(name).select(*columns))
        for name, columns in _SHARED_COLUMNS.items()
    }
    orders, shop_customers, items, reviews = run_concurrently(
        tables.spark, load_tasks
    ).values()
    paid_orders = persist(
        revenue.get_paid_orders(orders, tables.payments).drop(
            "order_id", DELIVERY_TIME_COL, ESTIMATED_DELIVERY_COL
        )
    )
    spending = persist(customers.customer_spending(paid_orders, shop_customers))
    revenue_input = paid_orders
    sales = items
    cents_col = None
    hot_keys = None
    if together:
        precompute_tasks = {
            "months": partial(
                persist, revenue.aggregate_paid_orders_by_month(paid_orders)
            ),
            "sales": partial(persist, catalog.product_and_seller_totals(items)),
            "hot": partial(sellers.hot_sales, items),
        }
        monthly_totals, sales, hot_keys = run_concurrently(
            tables.spark, precompute_tasks
        ).values()
        cents_col = "cents"
        # Two rows per month fit in one partition, so monthly and quarterly reports avoid a shuffle.
        revenue_input = monthly_totals.coalesce(1)
    builders = [
        partial(revenue.monthly_revenue_growth, revenue_input),
        partial(
            catalog.category_revenue_share,
            sales,
            tables.products,
            tables.translation,
            cents_col,
        ),
        partial(sellers.top_sellers_by_state, sales, tables.sellers, cents=cents_col),
        partial(customers.above_average_customers, spending),
        partial(customers.customer_segments, spending),
        partial(revenue.quarterly_revenue_growth, revenue_input),
        partial(delivery.late_delivery_by_state, orders, shop_customers),
        partial(delivery.review_by_delivery_speed, orders, reviews),
        partial(sellers.high_revenue_low_rating_sellers, items, reviews, hot=hot_keys),
        partial(catalog.product_monthly_growth, orders, items, hot_keys),
    ]
    return {builder.func.__name__: builder for builder in builders}


def business_report_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each of the ten business reports as CSV to its own directory.

    Each table is read and cast once, payments are aggregated once, and reports run concurrently.
    Returns each report's row count and control total, read back from the output for reconciliation.
    """
    output_dir = output_dir or create_scratch_dir(spark, "reports")
    builders = _get_report_builders(
        Tables(spark, data_dir), partial(materialize, purpose="shared"), together=True
    )

    def publish_report(name: str) -> DataFrame:
        control_total = zeroifnull(
            sum_amount(_CONTROL_TOTAL_COLUMNS.get(name, "revenue"))
        )
        return write_report(builders[name](), output_dir, name).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    totals = run_concurrently(
        spark, {name: partial(publish_report, name) for name in builders}
    )
    return reduce(DataFrame.unionByName, totals.values())


def export_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export revenue per product as spreadsheet-ready CSV, then read it back and return it."""
    tables = Tables(spark, data_dir)
    report = catalog.product_revenue(tables.products, tables.translation, tables.items)
    return write_report(report, output_dir, "product_revenue")


def adhoc_sql_over_views(
    spark: SparkSession, data_dir: str, sql: str = LEADING_SELLERS_SQL
) -> DataFrame:
    """Run an ad hoc SQL query against views of the nine typed tables and ten business reports.

    The tables are always registered as views. A report is only built if its name appears in the
    query. The default query returns the top seller and late delivery rate for each state.
    """
    tables = Tables(spark, data_dir)
    builders = _get_report_builders(tables)
    register_views({name: tables.typed(name) for name in BATCH_TABLES})
    register_views(
        {name: builder() for name, builder in builders.items() if name in sql.lower()}
    )
    return spark.sql(sql)
