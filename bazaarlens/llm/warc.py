"""Read and write web pages as dictionary-compressed WARC files.

A ``.warc.zst`` file starts with a skippable frame that holds a Zstandard dictionary. Each record
is a separate frame, which allows random access by offset. The dictionary compensates for the
limited compression context of such small frames.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bazaarlens.llm.batches import SLICE_BYTES, slice_batches
from bazaarlens.llm.columns import text_or_empty
from bazaarlens.llm.dictionaries import make_compressor, train_dictionary
from bazaarlens.llm.sampling import uniform_draw
from bazaarlens.llm.screening import mark_bitmap_candidates
from bazaarlens.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_MAGIC_RANGE,
    decompress_records,
    parse_record,
    render_record,
    skippable_frame,
)
from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import Materializer, temporary_tables

EXTENSION = ".warc.zst"
ARCHIVE_BYTES = 1 << 24
MAX_CONCURRENT_RENAMES = 32

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "refers_to_record string, payload binary, payload_bytes long, payload_digest string, "
    "path string, offset long"
)


def _with_originals(
    captures: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add ``original``: the canonical page's id and URL for a duplicate capture, otherwise null."""
    hashed = captures.withColumn("content", sha2("payload", 256))
    digests = materialize(hashed.where(length("payload") >= min_bytes).drop("payload"))
    canonical_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    originals = materialize(
        digests.groupBy("content")
        .agg(canonical_page.alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    flagged = mark_bitmap_candidates(hashed, originals, "content")
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return (
        join_dimension(
            flagged.where("suspect"), originals, "content", keys_from=digests
        )
        .unionByName(flagged.where("NOT suspect"), allowMissingColumns=True)
        .select(*captures.columns, when(is_revisit, col("original")).alias("original"))
    )


def _train_record_dictionary(captures: DataFrame, date: str, sample_size: int) -> bytes:
    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload"):
            records = [
                render_record(date, **page, original=None) for page in batch.to_pylist()
            ]
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    sample = captures.where(
        uniform_draw("page_id", "url") * captures.count() < sample_size
    )
    return train_dictionary(sample.mapInArrow(render_batches, "record binary"))


def _build_archives(
    captures: DataFrame, date: str, dictionary: bytes, level: int, archive_bytes: int
) -> DataFrame:
    """Return one row per archive, rolling over once compressed records reach ``archive_bytes``."""
    dictionary_frame = (
        skippable_frame(DICTIONARY_FRAME_MAGIC, dictionary) if dictionary else b""
    )

    def to_archive_batch(frames: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([dictionary_frame + frames], pa.binary())], ["archive"]
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = make_compressor(dictionary, level, write_checksum=True)
        frames = bytearray()
        for batch in slice_batches(batches, "payload"):
            for page in batch.to_pylist():
                frames += compressor.compress(render_record(date, **page))
                if len(frames) >= archive_bytes:
                    yield to_archive_batch(frames)
                    frames.clear()
        if frames:
            yield to_archive_batch(frames)

    return captures.mapInArrow(compress_batches, "archive binary")


def _write_archives(archives: DataFrame, output_dir: str) -> None:
    """Write one file per row through Spark's text sink, which commits on any Hadoop file system.

    The sink writes bytes unchanged but requires a line separator, so an empty skippable frame is
    used. It also sets the extension, so the files are renamed afterwards. Renames run concurrently
    because they are slow on object stores.
    """
    line_separator = skippable_frame(SKIPPABLE_MAGIC_RANGE[0]).decode("ascii")
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=line_separator)

    spark = archives.sparkSession
    hadoop_filesystem, _ = filesystem.resolve(spark, output_dir)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def rename_part_file(part_file: str) -> None:
        archive_path = part_file.removesuffix(".txt") + EXTENSION
        if not hadoop_filesystem.rename(
            hadoop_path(part_file), hadoop_path(archive_path)
        ):
            raise OSError(f"cannot name the archive {archive_path}")

    part_files = filesystem.glob(
        spark, filesystem.join(filesystem.escape_glob(output_dir), "part-*.txt")
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, part_files))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    dictionary_sample_size: int = 1000,
    level: int = 6,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC to ``output_dir``, which must not exist yet.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the others get revisit records. The dictionary is trained on about
    ``dictionary_sample_size`` records. Files roll over after ``archive_bytes`` of compressed
    records, which bounds writer and reader memory. Only duplicate pages are shuffled.

    Null HTML becomes an empty payload and a null URL is written as ``about:invalid``. URL
    characters outside printable ASCII are percent-encoded. A page with a null id is never the
    target of a revisit. Duplicate rows produce identical records, and extra columns are ignored.
    Empty input produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    dictionary = _train_record_dictionary(captures, date, dictionary_sample_size)
    with temporary_tables(pages.sparkSession, "payload-digests") as materialize:
        deduplicated = _with_originals(captures, min_revisit_bytes, materialize)
        _write_archives(
            _build_archives(deduplicated, date, dictionary, level, archive_bytes),
            output_dir,
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.zst`` files in ``input_dir`` as one ``RECORD_SCHEMA`` row per record.

    A revisit record has a null ``payload`` but carries the original payload's length and digest.
    Each task holds its compressed files and a few megabytes of records in memory. A corrupt file
    fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archive(path: str, archive: memoryview) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for offset, record in decompress_records(archive):
            rows.append(parse_record(record) | {"path": path, "offset": offset})
            batch_bytes += len(record)
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from parse_archive(path.as_py(), memoryview(content.as_buffer()))

    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{EXTENSION}")
    archives = reader.load(filesystem.escape_glob(input_dir)).select("path", "content")
    return archives.mapInArrow(parse_batches, RECORD_SCHEMA)
