import random
import re
from collections import Counter

import numpy as np
import pytest

from bazaarlens.llm.jobs import quality_outliers
from bazaarlens.llm.quality_rules import assess_quality, drop_low_quality
from bazaarlens.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.llm import support
from tests.support import rows, sample_dir

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_counts(text):
    words = support.split_words(text)
    lines = [line for line in (text or "").split("\n") if support.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force_and_filter_matches_assessment(spark, no_broadcast):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", " \r"], k=n)) for n in range(120)
    ]
    texts += ["a a a a a", "a a a a a a", "ab c d e f a bc d e f", "word " * 50_000]
    records = [
        support.make_document(100 + n, text, source="noise")
        for n, text in enumerate(texts)
    ]
    records += support.make_edge_case_documents()
    docs = support.with_conflicting_columns(support.make_documents_df(spark, records))
    assessed = assess_quality(docs)
    assert Counter(rows(assessed, "doc_id", *COUNT_COLUMNS)) == Counter(
        (record["doc_id"], *brute_force_counts(record["text"])) for record in records
    )
    assert assessed.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()

    filtered = drop_low_quality(docs)
    id_counts = Counter(rows(filtered, "doc_id"))
    assert (
        filtered.dtypes == docs.dtypes
        and id_counts[(7,)] == 2
        and id_counts[(None,)] == 1
    )
    assert id_counts == Counter(rows(assessed.filter("kept"), "doc_id"))


def test_detects_outliers_per_source(spark):
    def make_uppercase_text(seed):
        return support.prose(seed).upper()

    records = [
        support.make_document(n, support.prose(n), source="books") for n in range(40)
    ]
    records += [
        support.make_document(40 + n, make_uppercase_text(n), source="books")
        for n in range(10)
    ]
    records += [
        support.make_document(50 + n, make_uppercase_text(n), source="telegrams")
        for n in range(40)
    ]
    records += [support.make_document(90, support.prose(90), source="telegrams")]
    rejected = assess_quality(support.make_documents_df(spark, records)).filter(
        "NOT kept"
    )
    assert sorted(row.doc_id for row in rejected.collect()) == [*range(40, 50), 90]


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark):
    quality = {
        row["doc_id"]: row["quality"]
        for row in support.read_sample_table("labels", "sf0.1")
    }
    assessed = quality_outliers(spark, sample_dir("sf0.1")).filter("NOT base_failed")
    confusion_matrix = Counter(
        (quality.get(row.doc_id), row.kept) for row in assessed.collect()
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_robust_covariance_recovers_correlation_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.0], [0.0, 0.0, 4.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 4000),
            rng.normal(15, 1, (1000, 3)),
        ]
    )
    vectors = [("mixed", (np.rint(point * 1024) / 1024).tolist()) for point in points]
    vectors += [("clean", vector) for _, vector in vectors[:4000]] + [
        ("single", [1.0, 1.0, 1.0])
    ]
    df = spark.createDataFrame(vectors, "group string, vector array<double>")
    fits = {row.group: row for row in fit_robust_covariance(df, [0.01] * 3).collect()}

    def get_covariance(group):
        return np.linalg.inv(np.reshape(fits[group].precision, (3, 3)))

    assert get_covariance("clean") == pytest.approx(covariance, abs=0.3)
    assert get_covariance("mixed") / get_covariance("mixed")[0, 0] == pytest.approx(
        covariance, abs=0.3
    )
    assert fits["mixed"].center == pytest.approx([1, 2, 3], abs=0.1)
    assert fits["mixed"].log_det == pytest.approx(
        np.linalg.slogdet(get_covariance("mixed"))[1]
    )
    assert get_covariance("single") == pytest.approx(np.eye(3) * 1e-4)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_empty_input(spark):
    docs = support.make_documents_df(spark, [])
    assert assess_quality(docs).collect() == drop_low_quality(docs).collect() == []
