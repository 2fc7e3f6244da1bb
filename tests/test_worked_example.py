"""Check job output against hand-calculated results for a four-order dataset."""

import math
from datetime import date, datetime

import pytest

from bazaarlens.cli import discover_jobs
from bazaarlens.schemas import BATCH_TABLES
from tests.support import assert_same_rows, message, rows, write_tables

SHOP_TABLES = {
    "shop_orders": [
        ("o1", "c1", "delivered", "2023-01-01 23:00:00", "2023-01-02 00:30:00", None)
        + ("2023-01-06 09:00:00", "2023-01-06 00:00:00"),
        ("o2", "c2", "delivered", "2023-04-04 10:00:00", "n/a", None)
        + ("2023-04-15 08:00:00", "2023-04-20 00:00:00"),
        ("o3", "gone", "canceled", "2023-02-30 10:00:00"),
        ("o4", "c1", "delivered", "2023-04-08 12:00:00", None, None)
        + ("2023-04-14 00:00:00", "2023-04-14 00:00:00"),
    ],
    "shop_customers": [("c1", "ana", "02", None, "SP"), ("c2", "bo", "01", None, " ")],
    "sellers": [("s1", "01", None, "SP"), ("s2",), ("s3", None, None, "RJ")],
    "products": [
        ("p1", "casa", 10, 100, 1, 500, 10, 10, 10),
        ("p2", "rara", 20, None, 4, 2000, 5),
    ],
    "category_translation": [("casa", "home")],
    "geolocation": [("01", 0, 0), *[("01", 50, 50)] * 2, ("01", 91, 60), ("02", 0, 1)],
    "order_items": [
        ("o1", 1, "p2", "s2", None, 30, 6),
        *[("o1", 2, "p1", "s1", None, 10.1, 1.5)] * 2,
        ("o2", 1, "p1", "s1", None, 50, 5),
        ("o4", 1, "p2", "s2", None, 20, None),
        ("o9", 1, "p9", None, None, 0, 1),
    ],
    "order_payments": [
        ("o1", 1, None, 1, 9.2),
        ("o1", 2, "voucher", 3, 50),
        *[("o2", 1, "boleto", 1, 55)] * 2,
        ("o3", 1, "", None, 7),
    ],
    "order_reviews": [
        ("r1", "o1", "5"),
        ("r2", "o1", " 3 "),
        ("r3", "o1", "4,5"),
        ("r4", "o2", "2"),
        ("r5", "o3", "n/a"),
    ],
}
LIVE_EVENT_FIELDS = {
    "order_purchase_timestamp": "2023-04-04 09:00:00",
    "payment_value": 5,
}
MESSAGES = [
    message(
        1,
        "2024-01-01 10:15",
        order_id="x",
        product_category_name="casa, casa, rara",
        **LIVE_EVENT_FIELDS
    ),
    message(
        2,
        "2024-01-01 10:45",
        order_id="x",
        product_category_name="casa, casa, rara",
        **LIVE_EVENT_FIELDS
    ),
    message(3, "2024-01-01 10:50", order_id="o1", **LIVE_EVENT_FIELDS),
]

EXPECTED_FEATURES = {
    "o1": (
        59.2,
        29.6,
        3,
        2,
        3,
        2,
        2,
        50.2,
        50.2 / 3,
        9,
        3,
        9 / 50.2,
        40 / 3,
        100,
        2,
        1000,
        1000,
    )
    + (5, 5, 0, 1.5, 1, 1, 1, 2023, 1, 1, "delivered", "voucher", "SP", "SP", "home"),
    "o2": (110, 55, 1, 2, 1, 1, 1, 50, 50, 5, 5, 0.1, 10, 100, 1, 500, 1000)
    + (
        11,
        16,
        -5,
        None,
        0,
        1,
        0,
        2023,
        4,
        3,
        "delivered",
        "boleto",
        "Unknown",
        "SP",
        "home",
    ),
    "o3": (
        7,
        7,
        None,
        1,
        *[None] * 18,
        0,
        0,
        None,
        None,
        None,
        "canceled",
        *["Unknown"] * 4,
    ),
    "o4": (*[None] * 4, 1, 1, 1, 20, 20, None, None, None, 20, None, 4, 2000, None)
    + (
        6,
        6,
        0,
        None,
        0,
        1,
        0,
        2023,
        4,
        7,
        "delivered",
        "Unknown",
        "SP",
        "Unknown",
        "Unknown",
    ),
}
EXPECTED_REVIEW_SCORES = [("o1", 4, 1), ("o2", 2, 0), ("o3", None, 0)]

EXPECTED = {
    "order_payment_summary": [
        ("o1", 59.2, 29.6, 3, 2, "voucher"),
        ("o2", 110, 55, 1, 2, "boleto"),
        ("o3", 7, 7, None, 1, ""),
    ],
    "enrich_order_items": [
        ("o1", 1, "p2", "s2", 30, 6, "rara", None, 4, 2000, None, None),
        *[("o1", 2, "p1", "s1", 10.1, 1.5, "casa", "home", 1, 500, 1000, "SP")] * 2,
        ("o2", 1, "p1", "s1", 50, 5, "casa", "home", 1, 500, 1000, "SP"),
        ("o4", 1, "p2", "s2", 20, None, "rara", None, 4, 2000, None, None),
        ("o9", 1, "p9", None, 0, 1, *[None] * 6),
    ],
    "order_item_summary": [
        (
            "o1",
            3,
            2,
            2,
            50.2,
            50.2 / 3,
            9,
            3,
            40 / 3,
            100,
            2,
            1000,
            1000,
            "home",
            "SP",
            9 / 50.2,
        ),
        ("o2", 1, 1, 1, 50, 50, 5, 5, 10, 100, 1, 500, 1000, "home", "SP", 0.1),
        ("o4", 1, 1, 1, 20, 20, None, None, 20, None, 4, 2000, None, None, None, None),
        ("o9", 1, 1, 0, 0, 0, 1, 1, *[None] * 8),
    ],
    "order_review_summary": EXPECTED_REVIEW_SCORES,
    "review_score_distribution": [(None, 1), (2, 1), (4, 1)],
    "order_facts": [
        ("o1", "delivered", "ana", "SP", "SP", 1, 2, 59.2, 3, 50.2, 9, 4),
        ("o2", "delivered", "bo", " ", "SP", 0, 2, 110, 1, 50, 5, 2),
        ("o3", "canceled", None, None, None, 0, 1, 7, None, None, None, None),
    ],
    "delivery_calendar_features": [
        ("o1", 5, 5, 0, 1.5, 1, 1, 2023, 1, 1),
        ("o2", 11, 16, -5, None, 0, 1, 2023, 4, 3),
        ("o3", None, None, None, None, None, 0, None, None, None),
        ("o4", 6, 6, 0, None, 0, 1, 2023, 4, 7),
    ],
    "order_features": [
        (order_id, *values) for order_id, values in EXPECTED_FEATURES.items()
    ],
    "training_table": [
        (*score, *EXPECTED_FEATURES[score[0]]) for score in EXPECTED_REVIEW_SCORES
    ],
    "label_distribution": [(0, "not satisfied", 2, 66.67), (1, "satisfied", 1, 33.33)],
    "attach_class_weights": [
        ("o1", "train", 1, 1.5),
        ("o2", "train", 0, 0.75),
        ("o3", "train", 0, 0.75),
    ],
    "review_by_delivery_speed": [("Fast", 4, 3), ("Slow", 2, 1)],
    "product_monthly_growth": [
        ("p1", "2023-01", 20.2, None),
        ("p1", "2023-04", 50, 29.8),
        ("p2", "2023-01", 30, None),
        ("p2", "2023-04", 20, -10),
    ],
    "top_product_trends": [
        ("p1", "p1", "2023-01", 20.2, None),
        ("p1", "p1", "2023-04", 50, 29.8),
        ("p2", "p2", "2023-01", 30, None),
        ("p2", "p2", "2023-04", 20, -10),
    ],
    "category_monthly_growth": [
        ("home", "2023-01", 20.2, None, 100),
        ("home", "2023-04", 50, 29.8, 100),
    ],
    "top_customers": [("bo", 110)],
    "quarterly_revenue_series": [
        (2023, 1, "2023-Q1", 59.2, 0.0000592),
        (2023, 2, "2023-Q2", 110, 0.00011),
    ],
    "seller_scorecard": [
        ("s1", "SP", 70.2, 2, 2, 1, 3),
        ("s2", None, 50, 2, 2, 1, 4),
        ("s3", "RJ", None, 0, 0, 0, None),
    ],
    "route_delivery_quality": [
        ("SP", "SP", 1, 1, 100, 5),
        ("SP", "Unknown", 1, 0, 0, 11),
        ("Unknown", "SP", 1, 0, 0, 6),
    ],
    "revenue_reconciliation": [
        ("o2", 110, 55, 55, "overpaid"),
        ("o3", 7, None, 7, "no_items"),
        ("o4", None, 20, -20, "no_payments"),
        ("o9", None, 1, -1, "no_payments"),
    ],
    "duplicate_revenue_impact": [
        (None, 7, 7, 0, 0),
        ("2023-01", 59.2, 59.2, 0, 0),
        ("2023-04", 110, 55, 1, 50),
    ],
    "revenue_with_live_orders": [
        (date(2023, 1, 1), 59.2, 0, 59.2),
        (date(2023, 4, 4), 110, 10, 120),
    ],
    "stream_category_demand": [
        (datetime(2024, 1, 1, 10), "home", 2, 4),
        (datetime(2024, 1, 1, 10), "Unknown", 2, 2),
    ],
    "customer_cohort_retention": [
        ("2023-01", 0, 1, 1, 1, 59.2, 100),
        ("2023-01", 3, 1, 1, 1, None, 100),
        ("2023-04", 0, 1, 1, 1, 110, 100),
    ],
    "delivery_by_distance": [
        (None, 2, None, 6, 5.5),
        (0, 1, 0, 5, 11),
        (100, 2, 6371 * math.pi / 180, 1.5, 5),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    tables = {
        name: [dict(zip(BATCH_TABLES[name], row)) for row in SHOP_TABLES[name]]
        for name in SHOP_TABLES
    }
    return write_tables(
        tmp_path_factory.mktemp("shop"), order_messages=MESSAGES, **tables
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, shop_dir, name):
    assert_same_rows(rows(discover_jobs()[name](spark, shop_dir)), EXPECTED[name])
