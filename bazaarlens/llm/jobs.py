"""Corpus jobs. Each reads full tables from a directory and returns a per-row report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from bazaarlens.llm.bpe import encode_documents, load_vocabulary
from bazaarlens.llm.columns import is_held_out, text_or_empty
from bazaarlens.llm.corpus import read_corpus_table, token_digests
from bazaarlens.llm.exact_dedup import mark_exact_duplicates
from bazaarlens.llm.language_id import fit_language_model, identify_languages
from bazaarlens.llm.license_templates import LICENSE_NAMES
from bazaarlens.llm.licenses import scan_licenses
from bazaarlens.llm.mixing import MixConfig, cyclic_weights, plan_mix
from bazaarlens.llm.near_dedup import SimilarityConfig, group_near_duplicates
from bazaarlens.llm.quality_classifier import fit_quality_classifier, score_quality
from bazaarlens.llm.quality_rules import QualityRules, assess_quality
from bazaarlens.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from bazaarlens.llm.warc import read_warc, write_warc
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import create_scratch_dir


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    The base columns cover only the MIT, Apache and GPL license names: the match count and the
    word offsets of the first and last match. ``labels`` covers all known notices, and ``score``
    is the score of the most complete match.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices.label)), ",")

    name_matches = F.filter(
        "notices", lambda notice: notice.template < len(LICENSE_NAMES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), carry=[digest]
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files in a new directory, then read back the record metadata."""
    warc_dir = output_dir or filesystem.join(
        create_scratch_dir(spark, "archives"), "warc"
    )
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes)
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_outliers(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"), rules)
    distance = F.round("distance", 6).alias("distance")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", distance)


def language_predictions(
    spark: SparkSession, data_dir: str, max_rows_per_language: int = 2000
) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()), max_rows_per_language)
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, load_vocabulary(tokenizer), decoded=True)
    return encoded.select("doc_id", *token_digests())


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Group documents by five-word shingle similarity and mark each group's smallest id as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(similarity))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover the three generic rules. The span of an assignment runs
    from the start of its name to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_rows_per_class: int = 2000,
) -> DataFrame:
    """Predict each document's probability of high quality; training excludes the 20% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_quality_classifier(docs, train_labels, max_rows_per_class)
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Report each document's sampled word count, using round-robin source weights 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs), mix).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
