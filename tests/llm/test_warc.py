import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from bazaarlens.llm.jobs import archive_pages
from bazaarlens.llm.warc import read_warc, write_warc
from bazaarlens.llm.warc_format import decompress_records, parse_record, render_record
from tests.llm import support
from tests.support import rows, sample_dir, sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2024-01-02T03:04:05Z"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_sample_pages_round_trip(spark):
    assert sorted_rows(archive_pages(spark, sample_dir("sf0.001"))) == sorted(
        (
            page["page_id"],
            len(page["html"].encode()),
            digest(page["html"]),
            "response",
            None,
        )
        for page in support.read_sample_table("pages", "sf0.001")
    )


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, no_broadcast
):
    # Synthetic payload that mimics WARC record and archive framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nP*M\x18\0\0\0\0 é😀"
    pages = [
        (5, "http://a.example/", "copy", "revisit", 3),
        (3, "http://b.example/", "copy", "response", None),
        (3, "http://b.example/", "copy", "response", None),
        (None, "http://c.example/", "copy", "revisit", 3),
        (None, "http://d.example/", "no id", "response", None),
        (None, "http://d.example/", "no id", "response", None),
        (8, None, None, "revisit", 7),
        (7, "", "", "response", None),
        (9, "http://e.example/é\r\nWARC-Type: revisit", framing, "response", None),
        (10, "http://f.example/", support.prose(1, 500_000), "response", None),
        *[(n, "http://hot.example/", "copy", "revisit", 3) for n in range(100, 2100)],
    ]
    pages_df = support.with_conflicting_columns(
        spark.createDataFrame([p[:3] for p in pages], PAGES_SCHEMA)
    )
    write_warc(pages_df, str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc")).collect()

    assert Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ) == Counter(
        (page_id, len((html or "").encode()), digest(html), record_type, refers_to)
        for page_id, _, html, record_type, refers_to in pages
    )
    by_id = {record.page_id: record for record in records}
    assert by_id[9].payload.decode() == framing and by_id[5].payload is None
    assert by_id[9].url == "http://e.example/%C3%A9%0D%0AWARC-Type:%20revisit"
    assert by_id[8].url is None and by_id[5].refers_to_record == by_id[3].record_id


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(page_id, "u", html) for page_id, html in enumerate(["a", "abc"] * 2)]
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path / "warc"),
        min_revisit_bytes=3,
    )
    records_df = read_warc(spark, str(tmp_path / "warc"))
    assert sorted_rows(records_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 1),
    ]


def test_archives_are_valid_zstd_and_dictionary_improves_compression(spark, tmp_path):
    pages_df = spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet")
    write_warc(
        pages_df,
        str(tmp_path / "warc"),
        captured_at=datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC),
    )
    path, offset = rows(read_warc(spark, str(tmp_path / "warc")), "path", "offset")[-1]
    archive = Path(path.removeprefix("file:")).read_bytes()
    magic, dictionary_bytes = struct.unpack_from("<II", archive)
    assert path.endswith(".warc.zst") and magic == 0x184D2A5D

    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_bytes])
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert decompressed.count(f"WARC-Date: {DATE}\r\n".encode()) == pages_df.count()
    assert decompressed.endswith(decompressor.decompress(archive[offset:]))
    baseline_bytes = sum(
        len(zstandard.compress(record, 6)) for _, record in decompress_records(archive)
    )
    assert len(archive) - dictionary_bytes < 0.8 * baseline_bytes


def test_single_task_rolls_files_by_size_with_dictionary_in_each(spark, tmp_path):
    texts = [support.prose(seed) for seed in range(300)]
    pages_df = spark.createDataFrame(
        [(n, "u", text) for n, text in enumerate(texts)], PAGES_SCHEMA
    )
    write_warc(pages_df.coalesce(1), str(tmp_path / "warc"), archive_bytes=10_000)
    archives = [
        file.read_bytes() for file in (tmp_path / "warc").glob("part-*.warc.zst")
    ]
    assert len(archives) > 5
    for archive in archives:
        magic, dictionary_bytes = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D and len(archive) - dictionary_bytes < 11_000
    records = sorted_rows(
        read_warc(spark, str(tmp_path / "warc")), "page_id", "payload"
    )
    assert [payload.decode() for _, payload in records] == texts


def test_corrupt_or_truncated_records_raise():
    record = render_record(DATE, 1, "http://a.example/", b"payload", None)
    assert parse_record(record)["payload"] == b"payload"
    # The inputs below are intentionally corrupted.
    with pytest.raises(ValueError, match="does not match its digest"):
        parse_record(record.replace(b"payload", b"PAYLOAD"))
    with pytest.raises(ValueError, match="exactly one"):
        parse_record(record[:-5])
    with pytest.raises(ValueError, match="ends inside"):
        list(decompress_records(zstandard.compress(record)[:-3]))


def test_empty_input_round_trips_and_existing_output_dir_raises(spark, tmp_path):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    output_dir = str(tmp_path / "warc")
    write_warc(pages_df, output_dir)
    assert read_warc(spark, output_dir).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, output_dir)
