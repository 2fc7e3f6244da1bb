"""Test CSV ingestion from a landing table and from files against Python's ``csv`` module."""

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from bazaarlens.operators.inference import infer_column_types
from bazaarlens.plans import ingestion, reports
from bazaarlens.runtime.scratch import materialize
from bazaarlens.schemas import BATCH_TABLES
from bazaarlens.sources import csv_folder
from bazaarlens.sources.csv_exports import CsvExports, read_csv_table
from bazaarlens.sources.tables import Tables
from tests.support import (
    physical_plan,
    rows,
    sample_dir,
    session_settings,
    sorted_rows,
    table,
    write_tables,
)


def in_landing_table(spark, folder, texts):
    files = [(n, "t", datetime(2024, 1, 1), text) for n, text in enumerate(texts)]
    columns = "file_id table_name landed_at csv_text"
    return CsvExports.from_landing_table(table(spark, "csv_files", columns, *files))


def in_files(spark, folder, texts):
    for i, text in enumerate(texts):
        (folder / f"day [{i}] 100%.csv").write_bytes(text.encode())
    return CsvExports.from_files(spark, {"t": [str(folder)]})


def in_tiny_blocks(spark, folder, texts):
    """Load files with a small split size so they span multiple tasks, as large files do."""
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(max(5, sum(map(len, texts)) // 16))
    }
    read_lines = csv_folder._read_lines

    def read_with_small_splits(*args):
        with session_settings(spark, split_settings):
            return materialize(read_lines(*args), "test")

    with mock.patch.object(csv_folder, "_read_lines", read_with_small_splits):
        return in_files(spark, folder, texts)


parametrize_sources = pytest.mark.parametrize(
    "source", [in_landing_table, in_files, in_tiny_blocks]
)


def parse(text):
    """Parse CSV text into a header and records keyed by column name, omitting empty fields."""
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = filter(None, reader)
    return header, [{k: v for k, v in zip(header, record) if v} for record in records]


def random_csv(rng: random.Random, num_records: int) -> str:
    """Generate CSV with mixed quoting and line endings, stray quotes and text after end quotes."""

    def random_field():
        unquoted = "".join(
            rng.choices('ab "\\#é\U0001f600', k=rng.randrange(4))
        ).lstrip('"')
        quoted = "".join(
            rng.choices(["a", ",", '""', "\n", "\r\n", "\r"], k=rng.randrange(6))
        )
        return rng.choice([unquoted, f'"{quoted}"', f'"{quoted}"{unquoted}'])

    lines = [rng.sample(["x", '"y"', "z", '"w,\n"'], rng.randint(1, 4))]
    lines += [
        [random_field() for _ in range(rng.randrange(5))] for _ in range(num_records)
    ]
    text = "".join(rng.choice(["\n", "\r\n"]) + ",".join(line) for line in lines)
    prefix = rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"])
    return prefix + text.lstrip() + rng.choice(["", "\n", "\r\n", "\r"])


@parametrize_sources
@pytest.mark.parametrize("files, records", [(1, 12), (2, 25), (60, 8), (1, 3000)])
def test_random_csv_matches_python_parser(spark, tmp_path, source, files, records):
    rng = random.Random(records)
    columns = ["x", "y", "z", "w,\n"]
    texts = [random_csv(rng, records) for _ in range(files)]
    exports = source(spark, tmp_path, texts)
    expected = [
        tuple(map(record.get, columns)) for text in texts for record in parse(text)[1]
    ]
    assert Counter(
        rows(exports.select("t", dict.fromkeys(columns, "string")))
    ) == Counter(expected)


@parametrize_sources
def test_long_quoted_field_is_not_truncated(spark, tmp_path, source):
    comment = 'said "no",\\\r\n\U0001f600' * 40_000
    text = 'id,comment\n1,"' + comment.replace('"', '""') + '"\n2,end'
    exports = source(spark, tmp_path, [text])
    assert sorted_rows(exports.table("t", {"id": "int"})) == [(1, comment), (2, "end")]


@parametrize_sources
def test_handles_mixed_line_endings(spark, tmp_path, source):
    texts = [
        '\r\na,b\r\n1,"x\ny"\n2,z\r\n\n3,"q"\r\n',
        'a,b\n4,"x\r\ny"\r\n5,z\r\n\r\n6,w\n',
    ]
    assert sorted_rows(source(spark, tmp_path, texts).table("t", {"a": "int"})) == [
        (1, "x\ny"),
        (2, "z"),
        (3, "q"),
        (4, "x\r\ny"),
        (5, "z"),
        (6, "w"),
    ]


@parametrize_sources
def test_one_incompatible_value_in_any_file_widens_inferred_type(
    spark, tmp_path, source
):
    timestamp = "2023-01-01 00:00:00"
    texts = [
        f"small,big,real,time,mixed\n007,1,1,{timestamp},{timestamp}\n",
        "mixed,real,big,small\n1, 1e3 ,2147483648,-1\n",
        "unused\n",
    ]
    inferred_df = infer_column_types(source(spark, tmp_path, texts).cells()).drop(
        "table_name"
    )
    assert sorted_rows(inferred_df) == [
        ("big", "bigint", 2),
        ("mixed", "string", 2),
        ("real", "double", 2),
        ("small", "int", 2),
        ("time", "timestamp", 1),
        ("unused", "string", 0),
    ]


def test_undeclared_schema_is_inferred_in_header_order(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("when,id,note\n2023-01-01 10:00:00,1,x\n,2,3\n")
    sales_df = read_csv_table(spark, str(tmp_path / "sales.csv"))
    assert sales_df.dtypes == [
        ("when", "timestamp_ntz"),
        ("id", "int"),
        ("note", "string"),
    ]
    assert rows(sales_df) == [(datetime(2023, 1, 1, 10), 1, "x"), (None, 2, "3")]


def test_file_without_multiline_fields_is_split_without_shuffle(spark, tmp_path):
    text = "note,id\n" + "".join(f'"x, {i}",{i}\n' for i in range(5000))
    exports = in_tiny_blocks(spark, tmp_path, [text])
    assert exports.records.select("record_no.file_block_start").distinct().count() >= 16
    ids_df = exports.select("t", {"id": "int"})
    assert "hashpartitioning" not in physical_plan(ids_df)
    assert sorted_rows(ids_df) == [(i,) for i in range(5000)]


@parametrize_sources
def test_stray_and_unclosed_quotes_do_not_affect_subsequent_records(
    spark, tmp_path, source
):
    texts = [
        'id,name\r\n1,pipe 5"\n2,bolt\n3,nut\n4,nail 7"\n',
        'id,name\r\n5,5" pipe\n6,"a\nb"\n7,nut\n8,z\r\n',
        'id,name\n9,"c\nd","open\n10,""\n11,e""\n',
        'id,name\n12,"never closed\n13,f',
        "",
    ]
    names = ['pipe 5"', "bolt", "nut", 'nail 7"', '5" pipe', "a\nb", "nut", "z"]
    names += ["c\nd", None, 'e""', '"never closed', "f"]
    loaded_df = source(spark, tmp_path, texts).table("t", {"id": "int"})
    assert sorted_rows(loaded_df) == list(enumerate(names, 1))


def test_wide_header_is_not_truncated(spark, tmp_path):
    columns = [f"c{i}" for i in range(12_000)]
    assert in_landing_table(spark, tmp_path, [",".join(columns)]).column_names == {
        "t": columns
    }


def is_parseable(text, dtype):
    pattern = {"int": r"[+-]?\d+", "double": r"[+-]?\d+(\.\d+)?"}.get(dtype, r"(?s).+")
    return re.fullmatch(pattern, text) is not None


def test_row_and_null_counts_match_python_for_both_sources(spark, tmp_path, data_dir):
    columns_by_table, records_by_table = {}, {}
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        name = file["table_name"]
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / f"{file['file_id']}.csv").write_bytes(
            file["csv_text"].encode()
        )
        header, parsed = parse(file["csv_text"])
        columns_by_table.setdefault(name, set(BATCH_TABLES[name])).update(header)
        records_by_table.setdefault(name, []).extend(parsed)

    def count_nulls(name, column):
        dtype = BATCH_TABLES[name].get(column)
        return sum(
            not is_parseable(record.get(column, ""), dtype)
            for record in records_by_table[name]
        )

    expected = [
        (name, column, len(records_by_table[name]), count_nulls(name, column))
        for name in columns_by_table
        for column in columns_by_table[name]
    ]
    for base_path in (data_dir, str(tmp_path)):
        assert sorted_rows(ingestion.load_csv_tables(spark, base_path)) == sorted(
            expected
        )
        assert spark.table("order_items").dtypes[:7] == list(
            BATCH_TABLES["order_items"].items()
        )


def test_load_reports_header_only_files_and_skips_unknown_tables(spark, tmp_path):
    files = [
        {"file_id": 1, "table_name": "sellers", "csv_text": "seller_id,Seller_ID"},
        {"file_id": 2, "table_name": "coupons", "csv_text": "code\nA"},
    ]
    report_df = ingestion.load_csv_tables(
        spark, write_tables(tmp_path, csv_files=files)
    )
    columns = sorted([*BATCH_TABLES["sellers"], "Seller_ID"])
    assert sorted_rows(report_df) == [("sellers", column, 0, 0) for column in columns]


def test_extra_column_with_case_collision_can_be_queried_and_written(spark, tmp_path):
    files = [
        {"table_name": "sellers", "csv_text": "seller_id,Seller_ID,seller_id_2\na,b,c"}
    ]
    ingestion.load_csv_tables(
        spark, write_tables(tmp_path, csv_files=files), f"{tmp_path}/out"
    )
    loaded_df = spark.sql("SELECT seller_id, Seller_ID_3, seller_id_2 FROM sellers")
    assert rows(loaded_df) == [("a", "b", "c")]


def test_reports_match_for_csv_and_parquet_input(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    files = {
        "shop_orders": "shop_orders.csv",
        "order_reviews": "my_order_reviews_dataset.csv",
    }
    for name, file_name in files.items():
        with open(tmp_path / file_name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, BATCH_TABLES[name])
            writer.writeheader()
            writer.writerows(pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())
    csv_report_df = reports.review_by_delivery_speed(spark, str(tmp_path))
    assert rows(csv_report_df) == rows(
        reports.review_by_delivery_speed(spark, data_dir)
    )


def test_loaded_tables_can_be_written_for_downstream_jobs(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    ingestion.load_csv_tables(spark, data_dir, output_dir=str(tmp_path))
    parquet_report_df = reports.monthly_revenue_growth(spark, str(tmp_path))
    assert rows(parquet_report_df) == rows(
        ingestion.monthly_revenue_from_csv(spark, data_dir)
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Parquet or CSV data for sellers"):
        Tables(spark, str(tmp_path)).typed("sellers")
