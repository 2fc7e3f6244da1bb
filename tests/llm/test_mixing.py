import random
from collections import Counter, defaultdict

import pytest

from bazaarlens.llm.jobs import source_mix
from bazaarlens.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.llm import support
from tests.support import rows, sample_dir, sorted_rows


def make_sized_documents(sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        support.make_document(n, "w " * size, source=name)
        for n, (name, size) in enumerate(pairs)
    ]


def test_each_sample_source_is_within_half_a_document_of_target_size(spark):
    documents = {row["doc_id"]: row for row in support.read_sample_table("documents")}
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir("sf0.01")).collect():
        assert row.size == len(support.split_words(documents[row.doc_id]["text"]))
        assert row.taken in [copies * row.size for copies in range(4)]
        rows_by_source[documents[row.doc_id]["source"]].append(row)
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(rows_by_source))}
    corpus_size = sum(
        row.size for source_rows in rows_by_source.values() for row in source_rows
    )
    for source, source_rows in rows_by_source.items():
        sizes = [row.size for row in source_rows]
        target = source_rows[0].target
        assert {row.source_size for row in source_rows} == {sum(sizes)}
        assert target == pytest.approx(
            corpus_size * weights[source] / sum(weights.values())
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes) / 2


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1,000 words, "b" is capped at 30 and "é" at 90; "a" and null split the other 880 by weight (2:2).
    records = make_sized_documents(
        {"B": [0], "a": [10] * 50, "b": [10], "é": [10] * 3, None: [10] * 46}
    )
    docs = support.make_documents_df(spark, records)
    weights = cyclic_weights(docs)
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    plan = plan_mix(docs, weights).groupBy("source_size", "target").sum("copies")
    capped = [(0, 0, 0), (10, 30, 3), (30, 90, 9)]
    assert sorted_rows(plan) == [*capped, (460, 440, 44), (500, 440, 44)]


def test_sampling_rate_is_proportional_to_priority(spark, no_broadcast):
    docs = support.make_documents_df(
        spark, make_sized_documents({"web": [1, 2, 4, 40] * 2500})
    )
    # Rates of 0.1, 0.2 and 0.4 yield 2.1 words per four documents; the longest is always sampled.
    plan = plan_mix(docs, {"web": 1}, MixConfig(scale=42.1 / 47, priority="size"))
    rates = dict(plan.groupBy("size").avg("copies").collect())
    assert (
        rates == pytest.approx({1: 0.1, 2: 0.2, 4: 0.4, 40: 1.0}, abs=0.025)
        and rates[40] == 1
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rng = random.Random(0)
    records = make_sized_documents(
        {source: [rng.randrange(50) for _ in range(300)] for source in "ab"}
    )
    docs = support.make_documents_df(spark, records)
    weights = {"a": 1, "b": 2}
    plan = sorted_rows(plan_mix(docs, weights))
    repartitioned = support.make_documents_df(spark, records[::-1]).repartition(5)
    assert plan == sorted_rows(plan_mix(repartitioned, weights))
    assert plan != sorted_rows(plan_mix(docs, weights, MixConfig(seed=1)))


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    records = support.make_edge_case_documents() + [
        support.make_document(20, "left out", source="unweighted")
    ]
    docs = support.with_conflicting_columns(support.make_documents_df(spark, records))
    weights = {"web": 1, None: 1}
    config = MixConfig(scale=1.7)
    plan = rows(plan_mix(docs, weights, config), "doc_id", "copies")
    mixed = mix_sources(docs, weights, config)
    assert len(plan) == len(records) and {(5, 3), (20, 0), (1, 1)} <= set(plan)
    assert mixed.dtypes == docs.dtypes and mixed.subtract(docs).isEmpty()
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        doc_id for doc_id, copies in plan for _ in range(copies)
    )


def test_empty_input(spark):
    docs = support.make_documents_df(spark, [])
    weights = cyclic_weights(docs)
    assert (
        plan_mix(docs, weights).collect() == mix_sources(docs, weights).collect() == []
    )
