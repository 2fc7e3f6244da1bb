"""Business reports on revenue, customers, sellers and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import (
    baskets,
    catalog,
    customers,
    delivery,
    distance,
    revenue,
    sellers,
)
from bazaarlens.sources.tables import Tables
from bazaarlens.streaming.events import order_events
from bazaarlens.streaming.transport import read_messages


def _get_paid_orders(tables: Tables) -> DataFrame:
    return revenue.get_paid_orders(tables.orders, tables.payments)


def _load_customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return customers.customer_spending(_get_paid_orders(tables), tables.customers)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment revenue by purchase month and growth from the previous observed month."""
    return revenue.monthly_revenue_growth(_get_paid_orders(Tables(spark, data_dir)))


def quarterly_revenue_growth(
    spark: SparkSession, data_dir: str, status: str = "delivered"
) -> DataFrame:
    """Compute quarterly payments for orders in ``status``, with absolute and percentage change."""
    return revenue.quarterly_revenue_growth(
        _get_paid_orders(Tables(spark, data_dir)), status
    )


def quarterly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue from delivered orders in millions, labelled for charting."""
    return revenue.quarterly_revenue_series(quarterly_revenue_growth(spark, data_dir))


def duplicate_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue with and without duplicate payments, which other reports include."""
    tables = Tables(spark, data_dir)
    return revenue.duplicate_revenue_impact(tables.orders, tables.payments)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match item prices plus freight, for finance to review."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_reconciliation(tables.items, tables.payments)


def revenue_with_live_orders(
    spark: SparkSession, data_dir: str, live_orders: str | None = None
) -> DataFrame:
    """Compute daily revenue from batch orders plus streamed orders not yet in the batch data.

    ``live_orders`` is a message location, such as the stream archive, and defaults to ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    events = order_events(read_messages(spark, live_orders or data_dir))
    return revenue.revenue_with_live_orders(tables.orders, tables.payments, events)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item revenue and percentage of the total by English category name."""
    tables = Tables(spark, data_dir)
    return catalog.category_revenue_share(
        tables.items, tables.products, tables.translation
    )


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by item revenue."""
    return catalog.top_categories(category_revenue_share(spark, data_dir), n)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly item revenue, growth and revenue share by English category name."""
    tables = Tables(spark, data_dir)
    return catalog.category_monthly_growth(
        tables.orders, tables.items, tables.products, tables.translation
    )


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly revenue and growth from its previous month with sales."""
    tables = Tables(spark, data_dir)
    return catalog.product_monthly_growth(tables.orders, tables.items)


def top_product_trends(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return monthly revenue and growth for the ``n`` best-selling products."""
    tables = Tables(spark, data_dir)
    return catalog.top_product_trends(tables.orders, tables.items, n)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs in at least two orders, with confidence and lift for recommendations."""
    return baskets.products_bought_together(Tables(spark, data_dir).items)


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total spending is above the mean."""
    return customers.above_average_customers(_load_customer_spending(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by spending among those above the mean."""
    return customers.top_customers(_load_customer_spending(spark, data_dir), n)


def customer_segments(
    spark: SparkSession, data_dir: str, vip: float = 1000, regular: float = 500
) -> DataFrame:
    """Segment paying customers into VIP, Regular or Normal by total spending."""
    return customers.customer_segments(
        _load_customer_spending(spark, data_dir), vip, regular
    )


def segment_mix(
    spark: SparkSession, data_dir: str, vip: float = 1000, regular: float = 500
) -> DataFrame:
    """Return the count and share of customers in each spending segment."""
    return customers.segment_mix(customer_segments(spark, data_dir, vip, regular))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by first purchase month."""
    tables = Tables(spark, data_dir)
    return customers.customer_cohort_retention(
        tables.orders, tables.customers, tables.payments
    )


def top_sellers_by_state(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` sellers by item revenue in each state."""
    tables = Tables(spark, data_dir)
    return sellers.top_sellers_by_state(tables.items, tables.sellers, n)


def high_revenue_low_rating_sellers(
    spark: SparkSession, data_dir: str, below: float = 4, min_reviews: int = 10
) -> DataFrame:
    """Find sellers with above-average revenue and low ratings, who put the most revenue at risk."""
    tables = Tables(spark, data_dir)
    return sellers.high_revenue_low_rating_sellers(
        tables.items, tables.reviews, below, min_reviews
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, orders, lateness and review score per seller, counting each order once."""
    tables = Tables(spark, data_dir)
    return sellers.seller_scorecard(
        tables.sellers, tables.items, tables.orders, tables.reviews
    )


def seller_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per seller when exact counts are too expensive."""
    tables = Tables(spark, data_dir)
    return sellers.seller_reach_approx(tables.items, tables.orders, tables.customers)


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of late deliveries by customer state, worst first."""
    tables = Tables(spark, data_dir)
    return delivery.late_delivery_by_state(tables.orders, tables.customers)


def review_by_delivery_speed(
    spark: SparkSession, data_dir: str, fast: int = 5, normal: int = 10
) -> DataFrame:
    """Compute the mean review score for fast, normal and slow deliveries."""
    tables = Tables(spark, data_dir)
    return delivery.review_by_delivery_speed(
        tables.orders, tables.reviews, fast, normal
    )


def route_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time and lateness by seller state and customer state."""
    tables = Tables(spark, data_dir)
    return delivery.route_delivery_quality(
        tables.orders, tables.customers, tables.items, tables.sellers
    )


def delivery_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Summarize item freight and delivery time by seller-to-customer distance band."""
    tables = Tables(spark, data_dir)
    coordinates = distance.zip_coordinates(tables.typed("geolocation"))
    return distance.delivery_by_distance(
        coordinates,
        tables.sellers,
        tables.customers,
        tables.orders,
        tables.items,
        band_km,
    )


def delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 delivery days by customer state."""
    tables = Tables(spark, data_dir)
    return delivery.delivery_time_quantiles(tables.orders, tables.customers)
