import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from bazaarlens.llm import near_dedup
from bazaarlens.llm.components import connected_components
from bazaarlens.llm.definitions import NEAR_DUPLICATES_SQL
from bazaarlens.llm.jobs import near_duplicates
from bazaarlens.llm.minhash import SignatureLayout
from bazaarlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from bazaarlens.runtime.scratch import temporary_tables
from tests.llm import support
from tests.support import rows, sample_dir, sorted_rows


def shingles(text):
    words = support.split_words(support.ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts, threshold_pct):
    sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if value == high else value for value in component_ids]
    return [
        (n, len(sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    documents = duckdb.read_parquet(f"{data_dir}/documents.parquet")
    expected = documents.query("documents", NEAR_DUPLICATES_SQL)
    report = near_duplicates(spark, data_dir)
    assert report.columns == expected.columns
    assert sorted_rows(report) == sorted(expected.fetchall())


@pytest.mark.parametrize("percent, block_nodes", [(85, 512), (85, 4), (80, 16)])
def test_clusters_match_brute_force_for_any_block_size(spark, percent, block_nodes):
    rng = random.Random(percent)
    texts = [
        apply_random_edits(support.prose(1), rng.randint(1, 3), rng) for _ in range(200)
    ]
    texts += [
        f"{support.prose(2, 100)} {support.prose(10 + n, n)}" for n in range(1, 60)
    ]
    edit_chain = [support.prose(3)]
    while len(edit_chain) < 40:
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts += edit_chain
    rng.shuffle(texts)
    config = SimilarityConfig(percent / 100, block_nodes=block_nodes)
    clusters = group_near_duplicates(
        support.make_documents_df(spark, support.make_documents(texts)), config
    )
    assert sorted_rows(clusters) == brute_force_clusters(texts, percent)


def test_large_cluster_and_shared_passage_need_no_cross_block_comparisons(
    spark, monkeypatch
):
    def make_variant(seed):
        words = support.prose(1, 140).split()
        for pos in random.Random(seed).sample(range(10, 130, 10), 1 + 2 * (seed % 2)):
            words[pos] = f"edit{seed}"
        return " ".join(words)

    def spy_across_blocks(members, store):
        result = original_across_blocks(members, store)
        row_counts.append(result.count())
        return result

    original_across_blocks = near_dedup._across_blocks
    row_counts = []
    monkeypatch.setattr(near_dedup, "_across_blocks", spy_across_blocks)
    texts = [support.prose(1, 140), *map(make_variant, range(300))]
    texts += [
        f"{support.prose(2, 100)} {support.prose(10 + n, 30)}" for n in range(200)
    ]
    docs = support.make_documents_df(spark, support.make_documents(texts))
    clusters = group_near_duplicates(docs, SimilarityConfig(0.85, block_nodes=16))
    assert sorted_rows(clusters) == brute_force_clusters(texts, 85) and row_counts == [
        0
    ]


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += ["a b", "A\tB\n", "b a", "a b c", "É", "é", "", None]
    clusters = group_near_duplicates(
        support.make_documents_df(spark, support.make_documents(texts)),
        SimilarityConfig(0.85),
    )
    assert [row[2] for row in sorted_rows(clusters)] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_handles_edge_case_rows(spark, no_broadcast):
    records = support.make_edge_case_documents() + [
        support.make_document(20, support.prose(10, 60_000) + " end"),
        support.make_document(21, support.prose(9) + " end"),
        support.make_document(22, support.prose(6)),
        *[support.make_document(100 + n, support.prose(7)) for n in range(1000)],
    ]
    docs = support.with_conflicting_columns(support.make_documents_df(spark, records))
    canonical_ids = {20: 9, 21: 8, 2**63 - 1: -(2**63)} | {
        100 + n: 7 for n in range(1000)
    }
    ids = [record["doc_id"] for record in records]
    assert Counter(
        rows(group_near_duplicates(docs), "doc_id", "component_id", "kept")
    ) == Counter(
        (doc_id, canonical_ids.get(doc_id, doc_id), doc_id not in canonical_ids)
        for doc_id in ids
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_counts = Counter(set(ids) - set(canonical_ids))
    assert Counter(
        row.doc_id for row in deduplicated.collect()
    ) == expected_counts + Counter([None])


def test_signatures_within_radius_always_share_an_index_key(spark):
    layout = SignatureLayout.for_similarity(0.85, 1e-5)
    assert layout.miss_rate(0.85) <= 1e-5 and layout.miss_rate(0.9) < 1e-9
    rng = np.random.default_rng(0)

    def make_signature(errors_per_chunk):
        positions = [
            rng.choice(layout.width, errors, replace=False)
            for errors in errors_per_chunk
        ]
        return [
            int(sum(1 << layout.bits * chunk_positions))
            for chunk_positions in positions
        ]

    worst_case = [1] + [2] * (layout.chunks - 1)
    signatures = [[0] * layout.chunks] + [
        make_signature(rng.permutation(worst_case)) for _ in range(50)
    ]
    signatures.append(make_signature([2] * layout.chunks))
    signatures_df = spark.createDataFrame(
        enumerate(signatures), "n int, signature array<long>"
    )
    keys = layout.index_keys(signatures_df)
    candidates = (
        keys.join(keys.filter("n = 0"), "key", "left_semi").select("n").distinct()
    )
    assert sum(worst_case) == layout.radius and sorted_rows(candidates) == [
        (n,) for n in range(51)
    ]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 999)],
        (1000, 1000),
    ]
    with temporary_tables(spark, "test") as store:
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        )
        assert dict(components.collect()) == dict.fromkeys(
            range(1, 100), 0
        ) | dict.fromkeys(range(201, 1000), 200)


def test_empty_input(spark):
    docs = support.make_documents_df(spark, [])
    assert (
        group_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )
