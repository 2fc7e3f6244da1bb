"""Reject documents whose text statistics are outliers for their language and source.

Two fixed rules apply first: at least ten words, and at most 20% of them in repeated passages.
Documents that pass are represented by six features. A robust centre and covariance are estimated
per language and source, and a document is rejected if its Mahalanobis distance is too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, sqrt, struct, when

from bazaarlens.llm.columns import document_key, group_key, text_or_empty
from bazaarlens.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    quantize,
    squared_distance,
)
from bazaarlens.llm.screening import anti_join_keys
from bazaarlens.llm.text_statistics import text_statistics
from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import materialize

# Maps each variance-stabilised statistic to its minimum standard deviation. Most prose has no
# symbols or duplicate lines, and a single occurrence must not make a document an outlier.
STATISTICS = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.10,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``support`` is the assumed inlier fraction of each group, and
    ``false_alarms`` is the distance test's false positive rate on normally distributed features.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    false_alarms: float = 1e-6


def _row_key() -> Column:
    return struct(
        document_key().alias("document"), group_key("lang", "source").alias("group")
    )


def _evaluate_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats = docs.select(
        _row_key().alias("key"), text_statistics(text_or_empty()).alias("counts")
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    vector = when(
        ~base_failed, array(*[quantize(expr(formula)) for formula in STATISTICS])
    )
    features = (
        materialize(stats, "text-statistics")
        .select("key", "key.group", "counts.*")
        .withColumns({"base_failed": base_failed, "vector": vector})
    )
    vectors = features.filter("NOT base_failed").select("group", "vector")
    estimates = fit_robust_covariance(vectors, list(STATISTICS.values()), rules.support)
    max_distance = chi_square_quantile(1 - rules.false_alarms, len(STATISTICS)) ** 0.5
    distance = when(~col("base_failed"), sqrt(squared_distance(len(STATISTICS))))
    return (
        join_dimension(features, estimates, "group")
        .withColumn("distance", distance)
        .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
        .drop("vector", *estimates.columns)
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` per row.

    Documents that fail a fixed rule, including null and empty texts, have a null distance. A null
    ``lang`` or ``source`` forms its own group, and groups of three or fewer have no outliers.
    Duplicate rows are each counted and get the same result. Ids do not affect the result, and extra
    columns are ignored.
    """
    return (
        _evaluate_quality_rules(docs, rules)
        .select("key.document.doc_id", "*")
        .drop("key")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all their columns."""
    rejected_keys = materialize(
        _evaluate_quality_rules(docs, rules).filter("NOT kept").select("key"),
        "rejected",
    )
    return anti_join_keys(docs, _row_key(), rejected_keys)
