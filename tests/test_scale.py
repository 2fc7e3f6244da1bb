"""Scalability tests for skew handling, scan pruning and bounded query plans."""

import re
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, explode, lit, spark_partition_id

from bazaarlens.cli import discover_jobs
from bazaarlens.operators import baskets, carts, sellers, summaries
from bazaarlens.operators.joins import detect_hot_keys, join_dimension, join_dimensions
from bazaarlens.operators.windows import with_preceding_sum
from bazaarlens.plans import features, publishing, reports
from bazaarlens.plans.sql import load_statements
from bazaarlens.runtime.scratch import materialize
from bazaarlens.runtime.sizing import repartition_for_parsing
from bazaarlens.sources.tables import Tables
from bazaarlens.streaming import events
from bazaarlens.streaming.transport import read_messages
from tests.support import (
    assert_matches_sql,
    physical_plan,
    recorded_stages,
    rows,
    sample_dir,
    session_settings,
    sorted_rows,
    table,
    write_tables,
)

FACT_ROWS = 120_000


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so each shuffle partition runs as its own task, as on large data."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third of the rows share one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN concat('k', id) END AS key"
    return spark.range(FACT_ROWS, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(FACT_ROWS // 2).selectExpr(
        "concat('k', id) AS key", "id AS value"
    )


def test_detects_only_hot_keys(facts):
    assert set(detect_hot_keys(facts, "key")["key"]) == {"k0", None}


def test_join_dimensions_samples_once_and_detects_hot_keys_per_column(
    spark, no_broadcast, dimension
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sales = spark.range(FACT_ROWS).selectExpr(
        "concat('k', if(id % 3 = 0, 0, id)) AS key", "if(id % 2 = 0, 7, id) AS shop"
    )
    shops = spark.range(1000).selectExpr("id AS shop", "-id AS owner")
    assert detect_hot_keys(sales, "key", "shop") == {"key": ["k0"], "shop": [7]}
    joined = join_dimensions(
        sales.mapInArrow(count_rows, sales.schema), {"key": dimension, "shop": shops}
    )
    assert rows_read.value == FACT_ROWS
    expected = sales.join(dimension, "key", "left").join(shops, "shop", "left")
    assert sorted_rows(joined) == sorted_rows(expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_without_partition_skew(
    no_broadcast, many_tasks, facts, dimension, how
):
    joined = join_dimension(facts, dimension, "key", how)
    assert "Broadcast" not in physical_plan(joined)
    assert sorted_rows(joined) == sorted_rows(facts.join(dimension, "key", how))
    partition_counts = (
        joined.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert max(sizes) < sum(sizes) / 8


def test_small_dimension_is_broadcast(facts, dimension):
    assert "BroadcastHashJoin" in physical_plan(
        join_dimension(facts, dimension.limit(10), "key")
    )


def test_join_dimension_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="left and inner"):
        join_dimension(facts, dimension, "key", "full")


def test_hot_key_threshold_is_configurable_per_column(facts):
    with_key_copy = facts.withColumn("copy", col("key"))
    hot_keys = detect_hot_keys(with_key_copy, "key", "copy", min_shares={"copy": 0.5})
    assert (set(hot_keys["key"]), hot_keys["copy"]) == ({"k0", None}, [])


def item_counts(spark, items):
    """Count items, distinct products and distinct sellers per order.

    Product ``twice`` is duplicated in the products table.
    """
    return summaries.order_item_summary(
        items,
        table(spark, "products", "product_id", ("twice",), ("twice",)),
        table(spark, "category_translation", "product_category_name", ("toys",)),
        table(spark, "sellers", "seller_id", ("s",)),
    ).select(
        "order_id", "item_count", "distinct_product_count", "distinct_seller_count"
    )


def make_order_items(spark, order_id_expr, product_id_expr, seller_id_expr):
    return spark.range(FACT_ROWS, numPartitions=8).selectExpr(
        f"string({order_id_expr}) AS order_id",
        "int(id) AS order_item_id",
        f"string({product_id_expr}) AS product_id",
        f"string({seller_id_expr}) AS seller_id",
        "1D AS price",
        "1D AS freight_value",
    )


def test_distinct_counts_shuffle_each_item_and_each_order_once(spark):
    counts = item_counts(spark, make_order_items(spark, "id div 4", "id", "id"))

    def count_shuffled_rows(df):
        with recorded_stages(spark) as stages:
            df.write.save(format="noop", mode="append")
        return sum(stage.shuffleWriteRecords() for stage in stages)

    overhead = count_shuffled_rows(counts) - count_shuffled_rows(
        counts.select("order_id", "item_count")
    )
    assert 0 < overhead <= FACT_ROWS + FACT_ROWS // 4


def test_distinct_counts_with_nulls_and_duplicates(spark, no_broadcast):
    sales = [
        *[("copies", "p", "s")] * 2,
        *[
            ("mixed", "p", "s"),
            ("mixed", "p", "t"),
            ("mixed", "", "u"),
            ("mixed", None, None),
        ],
        *[("gaps", None, "s"), ("gaps", "p", None)],
        ("no ids", None, None),
        ("no seller", "p", None),
        ("relisted", "twice", "s"),
        (None, "p", "s"),
    ]
    items = table(spark, "order_items", "order_id product_id seller_id", *sales)
    assert sorted_rows(item_counts(spark, items)) == [
        (None, 1, None, None),
        ("copies", 2, 1, 1),
        ("gaps", 2, 1, 1),
        ("mixed", 4, 2, 3),
        ("no ids", 1, 0, 0),
        ("no seller", 1, 1, 0),
        ("relisted", 2, 1, 1),
    ]
    assert rows(item_counts(spark, items.limit(0))) == []


def test_hot_order_items_are_counted_without_shuffling_to_one_partition(
    spark, no_broadcast
):
    order_id_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 6 END"
    counts = item_counts(
        spark, make_order_items(spark, order_id_expr, "id % 7", "id % 2")
    )
    with recorded_stages(spark) as stages:
        null_key_row, hot_key_row, *other_rows = sorted_rows(counts)
    third = FACT_ROWS // 3
    assert (null_key_row, hot_key_row) == (
        (None, third, None, None),
        ("-1", third, 7, 2),
    )
    assert [row[1:] for row in other_rows] == [(2, 2, 2)] * (third // 2)
    # Only items with non-skewed keys (a third of the rows) are shuffled by order_id.
    assert third in [stage.shuffleWriteRecords() for stage in stages]


def test_repartitions_single_large_file_but_not_multi_file_table(spark, tmp_path):
    payloads = spark.range(100_000).selectExpr("id", "sha2(string(id), 512) AS payload")
    for num_files, expect_shuffle in [
        (1, spark.sparkContext.defaultParallelism > 2),
        (64, False),
    ]:
        payloads.repartition(num_files).write.parquet(str(tmp_path / str(num_files)))
        source = spark.read.parquet(str(tmp_path / str(num_files)))
        result = repartition_for_parsing(source, source, "id")
        assert ("Exchange" in physical_plan(result), result.count()) == (
            expect_shuffle,
            100_000,
        )


def test_preceding_sum_accumulates_across_partitions(spark, many_tasks):
    values = spark.range(3000).selectExpr("string(id % 2) AS g", "id", "id % 7 AS v")
    summed = with_preceding_sum(values, "before", col("v"), [desc("id")], ["g"])
    expected = []
    for ids in (range(2999, -1, -2), range(2998, -1, -2)):
        expected += zip(ids, accumulate((row_id % 7 for row_id in ids), initial=0))
    assert sorted_rows(summed, "id", "before") == sorted(expected)


def test_order_with_many_sellers_and_reviews_avoids_join_explosion(spark):
    size = 100_000
    ids = spark.range(size).withColumn("order_id", lit("o"))
    items = ids.selectExpr(
        "order_id", "string(id) AS seller_id", "if(id = 0, 2D, 1D) AS price"
    )
    reviews = ids.selectExpr(
        "order_id", "string(id) AS review_id", "3D AS review_score"
    )
    # Each review also appears on its own separate order; seller 0 has an item in one of these.
    reviews = reviews.union(reviews.withColumn("order_id", col("review_id")))
    items = items.union(
        items.filter("seller_id = '0'").withColumn("order_id", lit("7"))
    )
    report = sellers.high_revenue_low_rating_sellers(items, reviews)
    assert rows(report) == [("0", 2, 2.0 * (size + 1), size, 3.0)]


def test_orders_sharing_sellers_and_reviews_avoid_join_explosion(spark):
    size = 100_000
    ids = spark.range(size).withColumn("order_id", explode(lit(["a", "b"])))
    items = ids.selectExpr(
        "order_id", "string(id) AS seller_id", "if(id = 0, 1D, 2D) AS price"
    )
    reviews = ids.selectExpr(
        "order_id", "string(id) AS review_id", "3D AS review_score"
    )
    report = sellers.high_revenue_low_rating_sellers(items, reviews).drop("seller_id")
    assert rows(report.groupBy(*report.columns).count()) == [
        (2, 4.0 * size, size, 3.0, size - 1)
    ]


def test_report_with_bundled_review_ids_matches_sql(spark, monkeypatch, data_dir):
    monkeypatch.setattr(sellers, "MAX_PAIRS_PER_SALE", 0)
    name = "high_revenue_low_rating_sellers"
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), load_statements()[name], data_dir
    )


def test_large_baskets_generate_only_shared_product_pairs(spark):
    def make_basket(order_id, start, end):
        products = spark.range(start, end)
        return products.selectExpr(
            f"'{order_id}' AS order_id", "string(id) AS product_id"
        )

    items = (
        make_basket("a", 0, 100_000)
        .union(make_basket("b", 99_700, 200_000))
        .union(make_basket("c", 0, 2))
    )
    pairs = baskets.products_bought_together(items)
    assert rows(pairs.groupBy("pair_orders", "lift").count()) == [
        (2, 1.5, 300 * 299 // 2 + 1)
    ]


@pytest.mark.parametrize(
    "job, names",
    [
        (reports.top_product_trends, ["order_items"]),
        (
            publishing.business_report_suite,
            ["order_items", "order_reviews", "shop_orders"],
        ),
    ],
)
def test_large_tables_are_scanned_once(spark, monkeypatch, job, names):
    data_dir = sample_dir("sf0.001")
    read_table = Tables.declared
    row_counts = {
        name: read_table(Tables(spark, data_dir), name).count() for name in names
    }
    rows_read = {name: spark.sparkContext.accumulator(0) for name in names}

    def read_with_row_counter(tables, name):
        def count_rows(batches):
            for batch in batches:
                rows_read[name].add(len(batch))
                yield batch

        source = read_table(tables, name)
        return source.mapInArrow(count_rows, source.schema) if name in names else source

    monkeypatch.setattr(Tables, "declared", read_with_row_counter)
    job(spark, data_dir).collect()
    assert {name: counter.value for name, counter in rows_read.items()} == row_counts


def test_report_suite_shares_order_item_scans(spark, no_broadcast, tmp_path):
    item = {
        "order_id": "o",
        "order_item_id": 1,
        "product_id": "p",
        "seller_id": "s",
        "price": 1.0,
    }
    data_dir = write_tables(
        tmp_path,
        shop_orders=[{"order_id": "o"}],
        order_items=[item] * FACT_ROWS
        + [item | {"order_item_id": 2, "seller_id": "t"}],
        order_reviews=[{"order_id": "o", "review_id": "r", "review_score": "1"}],
        products=[{"product_id": "p", "product_category_name": "toys"}],
        category_translation=[{"product_category_name": "toys"}],
        sellers=[{"seller_id": "s"}],
    )
    with recorded_stages(spark) as stages:
        publishing.business_report_suite(spark, data_dir).collect()
    # Six scans: load, sampling, totals, monthly product aggregates and two for low-rated sellers.
    assert sum(stage.inputRecords() for stage in stages) // FACT_ROWS == 6


def test_reports_from_shared_aggregates_match_sql_on_edge_case_data(
    spark, no_broadcast, awkward_dir
):
    persist = partial(materialize, purpose="shared")
    builders = publishing._get_report_builders(
        Tables(spark, awkward_dir), persist, together=True
    )
    for name, build in builders.items():
        assert_matches_sql(build(), load_statements()[name], awkward_dir)


def test_report_suite_handles_extreme_timestamps_and_no_items(spark, tmp_path):
    timestamps = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
        "n/a",
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {
                "order_id": ts,
                "order_status": "delivered",
                "order_purchase_timestamp": ts,
            }
            for ts in timestamps
        ],
        order_payments=[{"order_id": ts, "payment_value": 0.1} for ts in timestamps],
    )
    totals = sorted_rows(publishing.business_report_suite(spark, data_dir))
    assert len(totals) == 10
    assert [total for total in totals if total[1:] != (0, 0.0)] == [
        ("monthly_revenue_growth", 4, 0.4),
        ("quarterly_revenue_growth", 4, 0.4),
    ]


def test_large_cart_preserves_all_lines_in_order(spark):
    line_numbers = range(-carts.LINES_PER_BLOCK - 5, 5 * carts.LINES_PER_BLOCK)
    lines = (
        spark.range(line_numbers.start, line_numbers.stop)
        .repartition(7)
        .selectExpr(
            "1L AS cart_id",
            "int(id) AS line_no",
            "string(id) AS product_id",
            "string(NULL) AS product_category_name",
            "0.1D AS price",
            "2 AS qty",
            "string(id) AS customer_id",
            "'' AS customer_city",
            "'' AS payment_type",
            "0D AS freight_value",
            "localtimestamp() AS checked_out_at",
        )
    )
    [cart] = carts.checkout_carts(lines).collect()
    assert cart.product_id == ", ".join(map(str, line_numbers))
    assert cart.product_category_name == ", " * (len(line_numbers) - 1)
    assert (cart.price, cart.customer_id) == (
        len(line_numbers) * 20 / 100,
        str(line_numbers[-1]),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if job.__module__ in (reports.__name__, features.__name__)
    ],
)
def test_report_and_feature_plans_avoid_costly_operators_and_forced_broadcasts(
    spark, no_broadcast, name
):
    plan = physical_plan(discover_jobs()[name](spark, sample_dir("sf0.001")))
    assert not re.search("CartesianProduct|NestedLoop|Python|collect_(list|set)", plan)
    assert "BroadcastExchange" not in plan or "TakeOrderedAndProject(limit=5" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            reports.review_by_delivery_speed(spark, sample_dir("sf0.001"))
        )
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,review_score:string>" in plan
    assert "order_approved_at" not in plan


def test_top_sellers_applies_window_group_limit_before_shuffle(spark):
    plan = physical_plan(reports.top_sellers_by_state(spark, sample_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(spark):
    messages = read_messages(spark, sample_dir("sf0.001"))
    validated = events.with_validation_outcome(events.decode_messages(messages))
    assert (
        physical_plan(validated.filter("outcome = 'ok' AND price > 1")).count(
            "from_json"
        )
        == 1
    )
