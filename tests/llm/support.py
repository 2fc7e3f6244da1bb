"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_page _salt _words advantage columns component copies count digest document draw group ids "
    "kept key label n_words node original outline payload place priority row rules score size "
    "spans suspect target vector weight words"
).split()

_SYLLABLES = "ba ke li mo nu pra sto ven dor al es in".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [" ".join(tokens[start : start + 12]) for start in range(0, words, 12)]
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    """Build one row of the ``documents`` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    """Build documents with sequential IDs starting at 0."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, blank and very long text, duplicates and a reused ID."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r"),
        make_document(4, prose(4), lang=None),
        make_document(5, prose(5), source=None),
        make_document(None, prose(6)),
        make_document(None, None, None, None),
        make_document(7, prose(7)),
        make_document(7, prose(7)),
        make_document(8, prose(8)),
        make_document(8, prose(9)),
        make_document(9, prose(10, 60_000)),
        make_document(10, "x" * 100_000),
        make_document(11, "İstanbul ΣΟΦΟΣ e\u0301 😀 漢字 \x00 a\xa0b \x1c \u212a"),
        make_document(-(2**63), "one"),
        make_document(2**63 - 1, "one"),
    ]


def make_documents_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from document records."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records), DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that an operator must neither read nor modify."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_documents(output_dir: Path, records: Iterable[dict]) -> str:
    """Write ``documents.parquet`` to ``output_dir`` and return the directory path."""
    pq.write_table(
        pa.Table.from_pylist(list(records), DOCUMENTS_SCHEMA),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


def read_sample_table(name: str, sample: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of records."""
    return pq.read_table(Path(sample_dir(sample), f"{name}.parquet")).to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
