"""Detect license notices using a positional index of their rarest words.

1. Tokenize each text and keep the words in the template vocabulary, preserving their positions.
2. Compute the inverse document frequency (IDF) of those words over the whole corpus.
3. Look up each document's highest-IDF words in the template postings. Each hit implies a start
   offset for the notice, which is a candidate if all of the template's rare words imply it.
4. Verify the key phrases word for word at each candidate.

The rare words come from the key phrases, so candidate generation has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bazaarlens.llm.columns import all_matches, ascii_lower, document_key, text_or_empty
from bazaarlens.llm.license_templates import LICENSE_WORD_PATTERN, TEMPLATES, Template
from bazaarlens.llm.small_tables import create_inline_table
from bazaarlens.runtime.scratch import materialize

_POSTING_SCHEMA = (
    "word string, offset int, template int, label string, rare_words int, "
    "expected array<struct<word: string, is_key: boolean, weight: double>>"
)


def _index_words(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Tokenize each document, replacing out-of-vocabulary words with null."""
    words = all_matches(ascii_lower(text_or_empty()), LICENSE_WORD_PATTERN)
    known_words = transform(words, lambda word: when(word.isin(*vocabulary), word))
    return docs.select(document_key().alias("document"), known_words.alias("words"))


def _compute_idf(index: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    doc_words = index.select(explode(array_distinct("words")).alias("word"))
    doc_freq = dict(doc_words.groupBy("word").count().collect())
    n_docs = index.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    spark: SparkSession,
    templates: Sequence[Template],
    idf: Mapping[str, float],
    rare_words: int,
) -> DataFrame:
    """Build postings for the ``rare_words`` highest-IDF key phrase words of each template."""
    postings = []
    for template_id, template in enumerate(templates):
        words, key_offsets = template.words, template.key_offsets
        rare_offsets = sorted(key_offsets, key=lambda offset: -idf[words[offset]])[
            :rare_words
        ]
        expected = [
            {"word": word, "is_key": offset in key_offsets, "weight": idf[word]}
            for offset, word in enumerate(words)
        ]
        postings += [
            (
                words[offset],
                offset,
                template_id,
                template.label,
                len(rare_offsets),
                expected,
            )
            for offset in rare_offsets
        ]
    return create_inline_table(spark, postings, _POSTING_SCHEMA)


def _find_candidates(index: DataFrame, postings: DataFrame) -> DataFrame:
    """Return start offsets matching all of a template's rare words, with the words ``found``."""
    start = col("position") - col("offset")
    left_padding = greatest(-start, lit(0))
    found = concat(
        array_repeat(lit(None).cast("string"), left_padding),
        F.slice("words", start + left_padding + 1, size("expected") - left_padding),
    )
    hits = (
        index.select("*", posexplode("words").alias("position", "word"))
        .join(broadcast(postings), "word")
        .select(
            "document", "template", "offset", start.alias("start"), found.alias("found")
        )
    )
    templates = postings.drop("word", "offset").dropDuplicates(["template"])
    return (
        hits.groupBy("document", "template", "start", "found")
        .agg(size(collect_set("offset")).alias("agreeing"))
        .join(broadcast(templates), "template")
        .filter("agreeing = rare_words")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    missing_words = F.filter(
        "expected",
        lambda expected, offset: ~expected.word.eqNullSafe(get("found", offset)),
    )

    def sum_weights(words):
        return aggregate(words, lit(0.0), lambda total, word: total + word.weight)

    notice = struct(
        greatest("start", lit(0)).cast("long").alias("start"),
        "template",
        "label",
        (1 - sum_weights(missing_words) / sum_weights("expected")).alias("score"),
    )
    has_key_phrases = ~exists(missing_words, lambda word: word.is_key)
    return candidates.filter(has_key_phrases).select("document", notice.alias("notice"))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, rare_words: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``notices`` (sorted by position) for each row.

    Each notice has ``start`` (zero-based word offset), ``template`` (index into ``templates``),
    ``label`` and ``score`` (IDF-weighted fraction of template words at their expected positions).
    Null and empty texts have no words and no notices. Duplicate rows and rows with a null id are
    processed normally, and extra columns are ignored.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    index = materialize(_index_words(docs, vocabulary), "license-words")
    idf = _compute_idf(index, vocabulary)
    postings = _build_postings(docs.sparkSession, templates, idf, rare_words)
    notices = (
        _verify_candidates(_find_candidates(index, postings))
        .groupBy("document")
        .agg(sort_array(collect_list("notice")).alias("notices"))
    )
    return (
        index.select("document", size("words").cast("long").alias("n_words"))
        .join(notices, "document", "left")
        .select(
            "document.doc_id", "n_words", coalesce("notices", array()).alias("notices")
        )
    )
