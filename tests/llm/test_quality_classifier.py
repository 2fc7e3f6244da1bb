import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bazaarlens.llm.jobs import quality_scores
from bazaarlens.llm.quality_classifier import (
    fit_quality_classifier,
    isotonic_curve,
    score_quality,
)
from bazaarlens.llm.sampling import sample_per_label
from bazaarlens.runtime.scratch import temporary_tables
from tests.llm import support
from tests.support import brute_force_auc, rows, sample_dir, sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_and_no_label_leakage(spark, tmp_path):
    labels = support.read_sample_table("labels")
    quality = {row["doc_id"]: row["quality"] for row in labels}
    scored = sorted(quality_scores(spark, sample_dir("sf0.01")).collect())
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in scored
    )
    held_out = [
        (quality[r.doc_id], r.score)
        for r in scored
        if r.held_out and r.doc_id in quality
    ]
    y_true, y_score = np.array(held_out).T
    assert (
        brute_force_auc(y_true, y_score) >= 0.97
        and np.mean((y_score - y_true) ** 2) <= 0.03
    )

    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    relabeled_dir = support.write_documents(
        tmp_path, support.read_sample_table("documents")[::-1]
    )
    assert sorted(quality_scores(spark, relabeled_dir).collect()) == scored


def test_threshold_separates_low_and_high_quality_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = quality_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    pass_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert pass_rates[0] <= 0.1 and pass_rates[1] >= 0.98


def test_calibration_recovers_known_curve_from_rebalanced_sample():
    rng = np.random.default_rng(0)
    values = rng.normal(size=40_000)
    labels = rng.random(len(values)) < 1 / (1 + np.exp(-(2 + 3 * values)))
    mask = ~labels | (rng.random(len(values)) < 0.25)
    weights = np.where(labels, 4.0, 1.0)
    knots = np.transpose(isotonic_curve(values[mask], labels[mask], weights[mask]))
    grid = np.linspace(-2, 2, 9)
    assert np.interp(grid, *knots) == pytest.approx(
        1 / (1 + np.exp(-(2 + 3 * grid))), abs=0.06
    )


def test_scoring_handles_edge_cases_and_does_not_truncate_long_text(spark):
    low_quality_texts = [
        " ".join(f"{w}###" for w in support.prose(n).upper().split()) for n in range(20)
    ]
    texts = [support.prose(100 + n) for n in range(20)] + low_quality_texts
    texts += [support.prose(0, 2000) + " ".join(low_quality_texts * 20)]
    records = [support.make_document(100 + n, text) for n, text in enumerate(texts)]
    docs = support.with_conflicting_columns(
        support.make_documents_df(spark, records + support.make_edge_case_documents())
    )
    labels = [(100 + n, int(n < 20)) for n in range(40)]
    labels += [(None, 1), (4, None), (5, 7), (7, 1), (7, 1), (9, 1), (999, 0)]
    scored = score_quality(
        docs, fit_quality_classifier(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    scores = rows(scored, "doc_id", "score")
    score_by_id = dict(scores)
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert score_by_id[1] == score_by_id[2] and score_by_id[4] > 0.5 > score_by_id[140]


def test_empty_labels_single_class_and_empty_input(spark):
    docs = support.make_documents_df(
        spark, support.make_documents(map(support.prose, range(20)))
    )
    untrained_model = fit_quality_classifier(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert set(rows(score_quality(docs, untrained_model), "score")) == {(0.5,)}
    assert score_quality(docs.limit(0), untrained_model).collect() == []
    positive_only_model = fit_quality_classifier(
        docs, docs.selectExpr("doc_id", "1 AS quality")
    )
    assert score_quality(docs, positive_only_model).filter("score <= 0.5").isEmpty()


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 3 AS label")
    with temporary_tables(spark, "test") as store:
        sample = sample_per_label(df, 10, store)
        assert sorted_rows(sample.groupBy("label", "label_rows").count()) == [
            (False, 4997, 10),
            (True, 3, 3),
        ]
        assert sorted_rows(sample) == sorted_rows(
            sample_per_label(df.repartition(3), 10, store)
        )
