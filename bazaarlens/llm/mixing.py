"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source's target is first filled with full copies of the source. For the remainder, each document
gets an inclusion probability proportional to its priority, and is ranked by the odds of a uniform
draw divided by the odds of that probability. Documents with probability one rank first and are
always included. The sample is the prefix of the ranking whose word count is closest to the
remainder, so a source misses its target by at most half a document.

Each sample's rank cutoff is found by iteratively refining a histogram. Documents are neither sorted
nor grouped, so even a heavily skewed source stays distributed across its input partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from bazaarlens.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_key,
    group_key,
    text_or_empty,
)
from bazaarlens.llm.sampling import uniform_draw
from bazaarlens.llm.small_tables import create_inline_table
from bazaarlens.operators.joins import join_dimension
from bazaarlens.operators.windows import with_preceding_sum
from bazaarlens.runtime.scratch import Materializer, materialize, temporary_tables

RANK_BITS = 50
HISTOGRAM_BITS = 10

Weights = DataFrame | Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. ``scale`` is the output size as a multiple of the corpus word count.
    ``priority`` is a SQL expression over a document's ``size`` and its other ``columns``, rounded
    up to an integer of at least 1. The default makes a full article a few times more likely to be
    sampled than a fragment."""

    scale: float = 1.0
    max_copies: int = 3
    priority: str = "log2(1 + size)"
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    indexed = with_preceding_sum(sources, "place", lit(1), [asc_nulls_last("source")])
    weights = array(*[lit(float(weight)) for weight in cycle])
    return indexed.select("source", weights[col("place") % len(cycle)].alias("weight"))


def _with_size_and_priority(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_stats = docs.select(
        struct("*").alias("columns"),
        "doc_id",
        group_key("source").alias("group"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        uniform_draw(lit(config.seed), document_key()).alias("draw"),
    )
    return doc_stats.withColumn(
        "priority", greatest(ceil(expr(config.priority)), lit(1))
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    cap = config.max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        estimate = (
            (config.scale * corpus_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(words_per_weight * col("weight"), cap)
            )
        words_per_weight = estimate


def _inclusion_rates(priority_totals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute the inclusion probability per unit of priority that yields ``rest`` expected words.

    The highest priorities may saturate at probability one, which raises the rate for the others.
    The correct rate for a source is the maximum over all possible saturation cutoffs.
    """
    window = Window.partitionBy("group").orderBy("priority")
    saturated_words = col("source_size") - F.sum("words").over(window)
    unsaturated_weight = F.sum(col("words").cast("double") * col("priority")).over(
        window
    )
    return (
        priority_totals.join(quotas, "group")
        .withColumn(
            "rate", try_divide(col("rest") - saturated_words, unsaturated_weight)
        )
        .groupBy(*quotas.columns)
        .agg(F.max("rate").alias("rate"))
    )


def _pareto_rank() -> Column:
    """Map the Pareto odds ratio r to the integer rank floor(2^50 * r / (1 + r))."""
    inclusion_prob = least(col("rate") * col("priority"), lit(1.0))
    numerator = col("draw") * (1 - inclusion_prob)
    normalized_rank = numerator / (numerator + inclusion_prob * (1 - col("draw")))
    rank = least(floor(normalized_rank * 2.0**RANK_BITS), lit(2**RANK_BITS - 1))
    return when((col("size") > 0) & (col("rest") > 0), rank)


def _find_rank_cutoffs(
    doc_stats: DataFrame, quotas: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Find the inclusive cutoff ``last_rank`` for each source with words left to sample."""
    source_cols = ["group", "rest", "rate"]
    cutoff_bins = quotas.filter("rest > 0").selectExpr(
        *source_cols, "rest AS lacking", "0L AS bin"
    )
    for shift in range(RANK_BITS - HISTOGRAM_BITS, -1, -HISTOGRAM_BITS):
        histogram = (
            join_dimension(doc_stats, cutoff_bins, "group", "inner")
            .withColumn("rank", _pareto_rank())
            .filter(shiftright("rank", shift + HISTOGRAM_BITS) == col("bin"))
            .groupBy(*source_cols, "lacking", shiftright("rank", shift).alias("bin"))
            .agg(
                *map(
                    expr,
                    ["sum(size) AS words", "min(rank) AS low", "max(rank) AS high"],
                )
            )
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("group").orderBy("bin")
        ) - col("words")
        cutoff_bins = materialize_temp(
            histogram.withColumn("lacking", col("lacking") - preceding_words).filter(
                "lacking > 0 AND lacking <= words"
            )
        )
        if cutoff_bins.filter("low < high").isEmpty():
            break
    return cutoff_bins.selectExpr(
        "group", "if(2 * lacking >= words, high, low - 1) AS last_rank"
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Compute each source's target, full copy count, inclusion rate and rank cutoff."""
    spark = doc_stats.sparkSession
    if not isinstance(weights, DataFrame):
        weights = create_inline_table(
            spark, weights.items(), "source string, weight double"
        )
    weights_by_source = weights.groupBy(group_key("source").alias("group"))
    with temporary_tables(spark, "rank-search") as materialize_temp:
        priority_totals = materialize_temp(
            doc_stats.groupBy("group", "priority").agg(F.sum("size").alias("words"))
        )
        sources = materialize_temp(
            priority_totals.groupBy("group")
            .agg(F.sum("words").alias("source_size"))
            .join(
                weights_by_source.agg(F.sum("weight").alias("weight")), "group", "left"
            )
            .withColumn("weight", greatest("weight", lit(0.0)))
        )
        quotas = (
            _with_targets(sources, config)
            .withColumn(
                "whole_copies", expr("floor(target / greatest(source_size, 1))")
            )
            .withColumn("rest", expr("target - whole_copies * source_size"))
        )
        quotas = materialize_temp(_inclusion_rates(priority_totals, quotas))
        rank_cutoffs = _find_rank_cutoffs(doc_stats, quotas, materialize_temp)
        return materialize(quotas.join(rank_cutoffs, "group", "left"), "source-quotas")


def _with_copies(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_copy = when(_pareto_rank() <= col("last_rank"), 1).otherwise(0)
    return join_dimension(doc_stats, quotas, "group").withColumn(
        "copies", col("whole_copies") + extra_copy
    )


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, source ``target`` and ``copies`` for each row.

    ``weights`` maps sources to weights, or is a DataFrame of ``source`` and ``weight``. Null is
    treated as its own source, and sources without a positive weight are excluded. Targets are
    capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    Documents with no words appear only in full copies of their source. Rows with the same id and
    text share a random draw, so they are sampled as a unit. The result is deterministic.
    """
    doc_stats = materialize(
        _with_size_and_priority(docs, config).drop("columns"), "document-sizes"
    )
    plan = _with_copies(doc_stats, _compute_quotas(doc_stats, weights, config))
    return plan.select("doc_id", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving its id and other columns."""
    doc_stats = _with_size_and_priority(docs, config)
    with temporary_tables(docs.sparkSession, "document-sizes") as materialize_temp:
        quotas = _compute_quotas(
            materialize_temp(doc_stats.drop("columns")), weights, config
        )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _with_copies(doc_stats, quotas)
        .select("columns", exploded_copies)
        .select("columns.*")
    )
