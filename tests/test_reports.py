"""Tests for business reports on small inputs, and for the accuracy of approximate aggregates."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from bazaarlens.operators import catalog, customers, delivery, revenue, sellers
from bazaarlens.plans import reports
from bazaarlens.sources.tables import Tables
from tests.support import create_duckdb_views, rows, sorted_rows, table


def make_paid_orders(spark, *purchases):
    """Build delivered orders from (purchase date, payment value) pairs."""
    orders = [
        (f"o{n}", "delivered", f"{date} 12:00:00")
        for n, (date, _) in enumerate(purchases)
    ]
    payments = [(f"o{n}", value) for n, (_, value) in enumerate(purchases)]
    return revenue.get_paid_orders(
        table(
            spark,
            "shop_orders",
            "order_id order_status order_purchase_timestamp",
            *orders,
        ),
        table(spark, "order_payments", "order_id payment_value", *payments),
    )


def make_spending_df(spark, **cents):
    return spark.createDataFrame(
        list(cents.items()), "customer_unique_id string, cents bigint"
    )


def test_monthly_growth_skips_missing_months_and_sorts_null_first(spark):
    orders = make_paid_orders(
        spark, ("2023-03-05", 150.0), ("2023-01-31", 100.0), ("n/a", 0.1)
    )
    assert rows(revenue.monthly_revenue_growth(orders)) == [
        (None, 0.1, None),
        ("2023-01", 100.0, 99.9),
        ("2023-03", 150.0, 50.0),
    ]


def test_growth_rate_is_null_when_previous_revenue_is_zero(spark):
    orders = make_paid_orders(
        spark, ("2022-12-31", 0.0), ("2023-04-01", 50.0), ("2023-07-01", 25.0)
    )
    assert rows(revenue.quarterly_revenue_growth(orders)) == [
        (2022, 4, 0.0, None, None, None),
        (2023, 2, 50.0, 0.0, 50.0, None),
        (2023, 3, 25.0, 50.0, -25.0, -50.0),
    ]


def test_revenue_from_duplicate_records_exceeds_int64_without_overflow(spark):
    timestamp = lit("2023-01-01").cast("timestamp_ntz")
    duplicates = spark.range(100_000).select(lit("o").alias("order_id"))
    records = duplicates.withColumn("order_purchase_timestamp", timestamp)
    payments = duplicates.withColumn("payment_value", lit(1e8))
    report = revenue.monthly_revenue_growth(
        revenue.get_paid_order_records(records, payments)
    )
    assert rows(report) == [("2023-01", 1e18, None)]


def test_revenue_share_excludes_categories_without_translation_row(spark):
    report = catalog.category_revenue_share(
        table(
            spark,
            "order_items",
            "product_id price",
            ("a", 10.0),
            ("b", 30.0),
            ("c", 60.0),
        ),
        table(
            spark, "products", "product_id product_category_name", *zip("abc", "xyz")
        ),
        table(
            spark,
            "category_translation",
            "product_category_name product_category_name_english",
            ("x", "toys"),
            ("y", None),
        ),
    )
    assert rows(report) == [(None, 30.0, 75.0), ("toys", 10.0, 25.0)]


def test_above_average_customers_excludes_total_equal_to_mean(spark):
    spending = make_spending_df(spark, a=100, b=200, c=300, d=None)
    assert rows(customers.above_average_customers(spending)) == [("c", 3.0)]


def test_negative_mean_is_not_rounded_towards_zero(spark):
    spending = make_spending_df(spark, a=-1, b=-2)
    assert rows(customers.above_average_customers(spending)) == [("a", -0.01)]


def test_segment_lower_bounds_are_inclusive(spark):
    spending = make_spending_df(spark, a=49_999, b=50_000, c=99_999, d=100_000, e=None)
    segments = [row[2] for row in sorted_rows(customers.customer_segments(spending))]
    assert segments == ["Normal", "Regular", "Regular", "VIP", "Normal"]


def test_tied_sellers_are_ranked_by_id(spark):
    items = table(
        spark, "order_items", "seller_id price", *[(name, 5.0) for name in "dcba"]
    )
    states = table(
        spark, "sellers", "seller_id seller_state", *[(name, None) for name in "abcd"]
    )
    ranked = sellers.top_sellers_by_state(items, states)
    assert sorted_rows(ranked, "seller_id", "ranking") == [("a", 1), ("b", 2), ("c", 3)]


def test_low_rated_sellers_require_ten_distinct_reviews_and_rounded_mean_below_four(
    spark,
):
    sales = [(name, name, 100.0) for name in ("nine", "ten", "almost")] + [
        ("tiny", "tiny", 1.0)
    ]
    sales += [("shared", "first", 100.0), ("shared", "second", 100.0)]
    reviews = [(f"n{n}", "nine", "1") for n in [*range(9), 0]] + [("r", "tiny", "")]
    reviews += [(f"t{n}", "ten", "3") for n in range(10)]
    reviews += [(f"a{n}", "almost", "3.996") for n in range(10)]
    reviews += [
        (f"s{n}", order_id, "1") for n in range(5) for order_id in ("first", "second")
    ]
    report = sellers.high_revenue_low_rating_sellers(
        table(spark, "order_items", "seller_id order_id price", *sales),
        table(spark, "order_reviews", "review_id order_id review_score", *reviews),
    )
    assert rows(report) == [("ten", 1, 1000.0, 10, 3.0)]


def test_delivery_after_midnight_on_estimated_date_is_late(spark):
    midnight = "2023-05-01 00:00:00"
    orders = table(
        spark,
        "shop_orders",
        "customer_id order_status order_delivered_customer_date order_estimated_delivery_date",
        ("c", "delivered", "2023-05-01 09:00:00", midnight),
        ("c", "delivered", midnight, midnight),
        ("c", "delivered", None, midnight),
        ("c", "canceled", "2023-06-01 00:00:00", midnight),
    )
    customer_states = table(
        spark, "shop_customers", "customer_id customer_state", ("c", "SP")
    )
    assert rows(delivery.late_delivery_by_state(orders, customer_states)) == [
        ("SP", 2, 1, 50.0)
    ]


@pytest.mark.parametrize("data_dir", ["sf0.1", "awkward"], indirect=True)
def test_delivery_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    tables = Tables(spark, data_dir)
    orders = tables.orders.join(tables.customers, "customer_id")
    delivered = orders.filter("order_status = 'delivered'")
    durations = defaultdict(list)
    time_cols = ("order_purchase_timestamp", "order_delivered_customer_date")
    for state, start, end in rows(
        delivered.dropna(subset=time_cols), "customer_state", *time_cols
    ):
        durations[state].append((end - start).total_seconds() / 86_400)

    result = rows(reports.delivery_time_quantiles(spark, data_dir))
    assert {row[0] for row in result} == set(durations)
    for state, count, *quantiles in result:
        days = sorted(durations[state])
        assert count == len(days)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect_left(days, value) + 1
            max_rank = bisect.bisect_right(days, value)
            tolerance = 1 + count / 1000
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_seller_reach_is_exact_at_low_cardinality(spark, data_dir):
    with create_duckdb_views(data_dir) as connection:
        expected = connection.sql("""
            SELECT seller_id, count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id)
            FROM order_items
            LEFT JOIN shop_orders USING (order_id)
            LEFT JOIN shop_customers USING (customer_id)
            WHERE seller_id IS NOT NULL
            GROUP BY seller_id
            """).fetchall()
    assert sorted_rows(reports.seller_reach_approx(spark, data_dir)) == sorted(expected)


def test_seller_reach_at_high_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    items = spark.range(200_000).selectExpr(
        "'s' AS seller_id", "string(id) AS order_id"
    )
    with_duplicates = items.union(items.sample(0.5, seed=1)).repartition(5)
    empty_tables = table(spark, "shop_orders", ""), table(spark, "shop_customers", "")
    [(orders, buyers)], reach_with_duplicates = (
        rows(
            sellers.seller_reach_approx(sales, *empty_tables),
            "approx_orders",
            "approx_buyers",
        )
        for sales in (items, with_duplicates)
    )
    assert abs(orders / 200_000 - 1) < 0.05 and buyers == 0
    assert reach_with_duplicates == [(orders, buyers)]
