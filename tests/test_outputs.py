"""Tests for report output, order upserts and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from bazaarlens.plans import baseline, ingestion, publishing
from bazaarlens.runtime.scratch import materialize, get_checkpoint_dir, temporary_tables
from bazaarlens.sources.reports import write_report, write_reports
from bazaarlens.sources.stored_table import StoredTable
from tests.support import rows, sample_dir, sorted_rows, write_tables


def test_report_files_have_bom_and_header_and_round_trip_text(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        '"q"',
        "l\nb",
        "l\r\nb",
        "x\r",
        "é\U0001f600",
        "c:\\",
        "#",
        " ",
        None,
    ]
    values = [(text, 12345678.91 + index) for index, text in enumerate(texts)]
    report = spark.createDataFrame(values, "name string, revenue double").repartition(3)
    write_report(report.union(report), str(tmp_path), "sales")
    assert sorted_rows(write_report(report, str(tmp_path), "sales")) == sorted_rows(
        report
    )
    files = list((tmp_path / "sales").glob("*.csv"))
    assert len(files) == 3
    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbfname,revenue\n") for file in files
    )


def test_large_amounts_are_written_without_scientific_notation(spark, tmp_path):
    expected = [
        "12345678.91",
        "-10000000.0",
        "98765432109876.5",
        "0.5",
        "NaN",
        "1.0E300",
    ]
    report = spark.createDataFrame(
        [(float(text),) for text in expected], "revenue double"
    )
    write_report(report.coalesce(1), str(tmp_path), "sales")
    [file] = (tmp_path / "sales").glob("*.csv")
    assert file.read_text().splitlines()[1:] == expected


def test_write_report_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_report(spark.range(1), str(tmp_path), "sales")
    assert (tmp_path / "sales" / "notes.txt").read_text() == "keep me"


def test_write_reports_raises_if_any_report_fails(spark, tmp_path):
    failing_report = spark.range(1).select(
        raise_error("no data").cast("string").alias("x")
    )
    with pytest.raises(Exception, match="no data"):
        write_reports({"fine": spark.range(1), "broken": failing_report}, str(tmp_path))


def test_report_suite_is_idempotent(spark, tmp_path):
    first, second = (
        sorted_rows(
            publishing.business_report_suite(
                spark, sample_dir("sf0.001"), str(tmp_path)
            )
        )
        for _ in range(2)
    )
    assert first == second
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        row[0] for row in first
    ]


def test_confusion_matrix_is_written_to_csv(spark, tmp_path):
    matrix = baseline.confusion_matrix(spark, sample_dir("sf0.001"), str(tmp_path))
    [file] = (tmp_path / "confusion_matrix").glob("*.csv")
    assert len(file.read_text().splitlines()) == 1 + matrix.count()


def test_adhoc_sql_can_join_tables_and_reports(spark):
    sql = """
        SELECT count(*) FROM customer_segments
        WHERE customer_unique_id NOT IN (SELECT customer_unique_id FROM shop_customers)
    """
    assert rows(publishing.adhoc_sql_over_views(spark, sample_dir("sf0.001"), sql)) == [
        (0,)
    ]


ORDERS = [
    {
        "order_id": order_id,
        "order_status": "old",
        "order_purchase_timestamp": f"{month}-01 00:00:00",
    }
    for order_id, month in [
        ("a", "2023-01"),
        ("b", "2023-02"),
        ("c", "2023-02"),
        ("d", "2023-03"),
    ]
]


def make_export(file_id, day, *records):
    return {
        "file_id": file_id,
        "table_name": "shop_orders",
        "landed_at": datetime(2024, 1, day),
        "csv_text": "\n".join(
            ["order_status,order_id,order_purchase_timestamp", *records]
        ),
    }


EXPORTS = [
    make_export(9, 1, "early,a,2023-07-01 00:00:00", "early,new,", "ignored,,"),
    make_export(2, 2, "lower id,a,", "first,b,", "last,b,2023-08-01 00:00:00"),
    make_export(3, 2, ",a,"),
]
EXPECTED_UPSERTED_ROWS = [
    ("a", None, 3),
    ("b", "last", 2),
    ("c", "old", None),
    ("d", "old", None),
    ("new", "early", 9),
]


def run_upsert(spark, tmp_path, exports):
    data_dir = write_tables(tmp_path / "input", shop_orders=ORDERS, csv_files=exports)
    upserted = ingestion.upsert_order_exports(spark, data_dir, str(tmp_path / "orders"))
    return sorted_rows(upserted, "order_id", "order_status", "source_file_id")


@pytest.mark.parametrize(
    "runs", [[[0, 1, 2], [0, 1, 2]], [[], [0], [1], [2]], [[2], [1], [0]]]
)
def test_upsert_is_idempotent_and_independent_of_export_order(spark, tmp_path, runs):
    results = [
        run_upsert(spark, tmp_path, [EXPORTS[index] for index in run]) for run in runs
    ]
    assert results[-1] == EXPECTED_UPSERTED_ROWS


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    run_upsert(spark, tmp_path, [])
    march_partition = tmp_path / "orders" / "filed_month=2023-03-01"
    files = set(march_partition.iterdir())
    assert run_upsert(spark, tmp_path, EXPORTS) == EXPECTED_UPSERTED_ROWS
    assert set(march_partition.iterdir()) == files


def test_upsert_recovers_from_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    run_upsert(spark, tmp_path, [])

    def clear_partition_and_fail(self, df):
        for file in (tmp_path / "orders" / "filed_month=2023-02-01").iterdir():
            file.unlink()
        raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(StoredTable, "_overwrite_partitions", clear_partition_and_fail)
        run_upsert(spark, tmp_path, EXPORTS[:2])
    assert run_upsert(spark, tmp_path, EXPORTS) == EXPECTED_UPSERTED_ROWS
    assert run_upsert(spark, tmp_path, []) == EXPECTED_UPSERTED_ROWS


@pytest.mark.parametrize("max_named", [2, 3])
def test_filter_and_join_select_same_affected_partitions(spark, tmp_path, max_named):
    days = spark.range(12).selectExpr(
        "id", "date_from_unix_date(nullif(int(id % 4), 0)) AS day"
    )
    table = StoredTable(spark, str(tmp_path / "days"), days.schema, "day")
    table.seed(days.filter("id % 4 != 3"))
    affected = table.partitions_of(days.filter("id IN (0, 1, 3, 5)"), max_named)
    assert sorted_rows(affected) == sorted_rows(days.filter("id % 4 < 2"))


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1), "test").inputFiles()
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark, "test") as store:
        file = Path(store(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
