from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col

from bazaarlens.llm import exact_dedup
from bazaarlens.llm.definitions import EXACT_DUPLICATES_SQL
from bazaarlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from bazaarlens.llm.jobs import exact_duplicates
from bazaarlens.llm.screening import BITMAP_PAGES_KEY
from tests.llm import support
from tests.support import rows, sample_dir, session_settings, sorted_rows


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    documents = duckdb.read_parquet(f"{data_dir}/documents.parquet")
    expected = documents.query("documents", EXACT_DUPLICATES_SQL)
    report = exact_duplicates(spark, data_dir)
    assert report.columns == expected.columns
    assert sorted_rows(report) == sorted(expected.fetchall())


@pytest.mark.parametrize("pages", ["1", "65536"])
def test_deduplicates_edge_cases_and_hot_key_for_any_bitmap_size(
    spark, no_broadcast, pages
):
    prefix = "s" * 1000
    texts = [
        prefix + "a",
        prefix + "b",
        prefix + "a",
        "Case",
        "case",
        "é",
        "e\u0301",
        *["hot"] * 2000,
    ]
    texts += [f"pair {i // 2}" for i in range(3000)]
    records = support.make_edge_case_documents() + [
        support.make_document(100 + n, t) for n, t in enumerate(texts)
    ]
    ids_by_text = defaultdict(list)
    for record in records:
        ids_by_text[record["text"] or ""].append(record["doc_id"])
    canonical_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }

    docs = support.with_conflicting_columns(support.make_documents_df(spark, records))
    with session_settings(spark, {BITMAP_PAGES_KEY: pages}):
        marked = mark_exact_duplicates(docs)
        deduplicated = drop_exact_duplicates(docs)
    assert Counter(rows(marked)) == Counter(
        (doc_id, canonical_ids[text], len(ids), doc_id == canonical_ids[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(
        (row.text or "", row.doc_id) for row in deduplicated.collect()
    ) == Counter(canonical_ids.items())


def test_hashes_only_texts_with_matching_length_and_prefix(spark):
    texts = ["own length", "abcX", "abcY", "xyzX", "abcX"]
    hashed = exact_dedup._hash_duplicate_candidates(
        support.make_documents_df(spark, support.make_documents(texts)),
        col("doc_id"),
        3,
    )
    assert sorted_rows(hashed.filter("digest IS NOT NULL"), "row") == [(1,), (2,), (4,)]


def test_empty_input(spark):
    docs = support.make_documents_df(spark, [])
    assert (
        mark_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )
