"""Scan for credentials with regular expressions, using a trigram index as a pre-filter.

Each rule's pattern implies a Boolean query over trigrams. The postings of those trigrams are
intersected per document, and the pattern is run on the documents that satisfy its query. A rule
with no mandatory trigram, such as a run of hex digits, is run on every document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bazaarlens.llm.columns import all_matches, document_key, text_or_empty
from bazaarlens.llm.screening import filter_bitmap_candidates
from bazaarlens.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    trigram_postings,
    trigram_query,
)
from bazaarlens.runtime.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose capture ``group`` holds the secret.

    Matches must be non-empty, and the secret must end where the match ends. A match whose secret
    is shorter than ``min_length`` is dropped, but still consumes its text. The reported span covers
    the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i):\x20bearer\x20([A-Za-z0-9+/_.=~-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=4),
)

RULES = GENERIC_RULES + FORMAT_RULES


def candidate_rules(texts: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each ``document`` that satisfies a query, with the matching rule ids in ``rules``."""
    trigrams = sorted(set().union(*[query.trigrams() for query in queries.values()]))
    matched_ids = [
        when(query.holds("present"), rule_id) for rule_id, query in queries.items()
    ]
    return (
        trigram_postings(texts, trigrams)
        .groupBy("document")
        .agg(collect_set("trigram").alias("present"))
        .select("document", array_compact(array(*matched_ids)).alias("rules"))
        .filter("size(rules) > 0")
    )


def _measure_matches(rule: SecretRule) -> Column:
    """Return the lengths of each match, its preceding gap and its secret, or null if no match."""
    text = col("text")
    parts = {
        "gap": split(text, rule.pattern),
        "match": all_matches(text, rule.pattern),
        "secret": all_matches(text, rule.pattern, rule.group),
    }
    lengths = [
        transform(strings, length).alias(name) for name, strings in parts.items()
    ]
    return when(text.rlike(rule.pattern), arrays_zip(*lengths))


def _run_rules(texts: DataFrame, rules: Mapping[int, SecretRule]) -> DataFrame:
    """Apply the rules listed in each text's ``rules`` column and return one row per match."""
    matches = coalesce(
        *[
            when(col("rule") == rule_id, _measure_matches(rule))
            for rule_id, rule in rules.items()
        ]
    )
    return (
        texts.select("document", "text", explode("rules").alias("rule"))
        .select("document", "rule", posexplode(matches).alias("place", "lengths"))
        .select("document", "rule", "place", "lengths.*")
        .filter("match IS NOT NULL")
    )


def _matches(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    unindexed = {
        rule_id: rules[rule_id] for rule_id in queries if rule_id not in indexed
    }
    match_dfs = []
    if indexed:
        candidates = materialize(candidate_rules(texts, indexed), "secret-candidates")
        to_verify = filter_bitmap_candidates(texts, candidates, "document").join(
            candidates, "document"
        )
        match_dfs.append(
            _run_rules(to_verify, {rule_id: rules[rule_id] for rule_id in indexed})
        )
    if unindexed:
        match_dfs.append(
            _run_rules(texts.withColumn("rules", lit(list(unindexed))), unindexed)
        )
    return reduce(DataFrame.union, match_dfs)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start, then rule order.

    A span has ``kind``, ``start`` and ``end``, with 0-based, end-exclusive code point offsets.
    Matches of the same rule do not overlap; matches of different rules may. Null and empty texts
    have no spans. Duplicate rows and rows with a null id are scanned normally, and extra columns
    are ignored. The secret values are not included in the result.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    cumulative_window = Window.partitionBy("document", "rule").orderBy("place")
    kind = lit([rule.kind for rule in rules])[col("rule")]
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    whole_match = lit([rule.whole_match for rule in rules])[col("rule")]
    start = col("end") - when(whole_match, col("match")).otherwise(col("secret"))
    span = struct(start.alias("start"), "rule", "end", kind.alias("kind"))
    spans_by_doc = (
        _matches(texts, rules)
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("match")).over(cumulative_window))
        .filter(col("secret") >= min_length)
        .groupBy("document")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    fields = ("kind", "start", "end")
    spans = transform(
        "spans", lambda span: struct(*[span[key].alias(key) for key in fields])
    )
    return (
        texts.select("document")
        .join(spans_by_doc, "document", "left")
        .select("document.doc_id", coalesce(spans, array()).alias("spans"))
    )
