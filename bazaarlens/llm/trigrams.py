"""Build a trigram index and translate regular expressions into Boolean queries against it.

A query is a necessary condition: every text that matches the regex satisfies it. The index and the
queries both lowercase ASCII, so one index serves case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from bazaarlens.llm.columns import ascii_lower
from bazaarlens.llm.small_tables import create_inline_table

MAX_EXPANSIONS = 8

# Nested character classes, class intersections, vertical whitespace, and Unicode or comment flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z]*[uUx]")


@dataclass(frozen=True)
class TrigramQuery:
    """An ``AND`` or ``OR`` expression over trigrams and nested queries."""

    operator: str
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = [
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        ]
        return set().union(*trigram_sets)

    def _sql(self, trigrams_col: str) -> str:
        conditions = [
            (
                f"array_contains({trigrams_col}, string(X'{term.encode().hex()}'))"
                if isinstance(term, str)
                else f"({term._sql(trigrams_col)})"
            )
            for term in self.terms
        ]
        return f" {self.operator} ".join(conditions) or "true"

    def holds(self, trigrams_col: str) -> Column:
        """Return a predicate that evaluates the query against the array column ``trigrams_col``."""
        return expr(self._sql(trigrams_col))


MATCH_ALL = TrigramQuery("AND", ())


def _combine(operator: str, terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    terms = list(dict.fromkeys(terms))
    if MATCH_ALL in terms:
        if operator == "OR":
            return MATCH_ALL
        terms.remove(MATCH_ALL)
    if len(terms) == 1 and isinstance(terms[0], TrigramQuery):
        return terms[0]
    return TrigramQuery(operator, tuple(terms))


def _contains_one_of(literals: Collection[str]) -> TrigramQuery:
    def contains(literal: str) -> TrigramQuery:
        return _combine(
            "AND", (literal[start : start + 3] for start in range(len(literal) - 2))
        )

    return _combine("OR", map(contains, sorted(literals)))


def _bounded_union(alternatives: list[set[str] | None]) -> set[str] | None:
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= MAX_EXPANSIONS else None


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes is None or suffixes is None:
        return None
    return _bounded_union(
        [{prefix + suffix for prefix in prefixes for suffix in suffixes}]
    )


def _expand_literals(sequence: Iterable) -> set[str] | None:
    """Return all strings a subpattern can match, or None unless they form a small ASCII set."""
    expansions = {""}
    for opcode, operand in sequence:
        match opcode.name, operand:
            case "LITERAL", code if code < 128:
                literals = {chr(code).lower()}
            case "RANGE", (first, last) if last < 128:
                literals = {chr(code).lower() for code in range(first, last + 1)}
            case "IN", members:
                literals = _bounded_union(
                    [_expand_literals([member]) for member in members]
                )
            case "BRANCH", (_, branches):
                literals = _bounded_union(
                    [_expand_literals(branch) for branch in branches]
                )
            case "SUBPATTERN", (*_, subpattern):
                literals = _expand_literals(subpattern)
            case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, subpattern):
                literals = _bounded_union([{""}, _expand_literals(subpattern)])
            case "AT" | "ASSERT" | "ASSERT_NOT", _:
                literals = {""}
            case _:
                literals = None
        expansions = _concat_expansions(expansions, literals)
    return expansions


def _required_trigrams(sequence: Iterable) -> TrigramQuery:
    """Build a query by greedily expanding runs of literals and requiring each run's trigrams."""
    clauses, run = [], {""}
    for opcode, operand in sequence:
        literals = _expand_literals([(opcode, operand)])
        if extended_run := _concat_expansions(run, literals):
            run = extended_run
            continue
        clauses.append(_contains_one_of(run))
        run = literals or {""}
        match opcode.name, operand:
            case "BRANCH", (_, branches):
                clauses.append(_combine("OR", map(_required_trigrams, branches)))
            case "SUBPATTERN", (*_, subpattern):
                clauses.append(_required_trigrams(subpattern))
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
                min_repeats,
                _,
                subpattern,
            ):
                clauses.append(
                    _required_trigrams(list(subpattern) * min(min_repeats, 3))
                )
    return _combine("AND", [*clauses, _contains_one_of(run)])


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a prefilter query for ``pattern``, or return ``MATCH_ALL`` if none can be derived.

    Patterns run in Java but are analysed with Python's parser. Syntax that Python rejects or parses
    differently, such as nested classes or Unicode case folding, falls back to ``MATCH_ALL``.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(regex_syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigram_postings(texts: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build an inverted index of ``trigrams`` in ``text``: one ``document`` row per occurrence."""
    trigram_lookup = create_inline_table(
        texts.sparkSession, [(gram.encode(),) for gram in trigrams], "gram binary"
    )
    return (
        texts.select("document", ascii_lower(col("text")).cast("binary").alias("bytes"))
        .selectExpr(
            "*", "explode_outer(sequence(1, greatest(length(bytes) - 2, 1))) AS start"
        )
        .selectExpr("document", "substring(bytes, start, 3) AS gram")
        .join(broadcast(trigram_lookup), "gram", "left_semi")
        .selectExpr("string(gram) AS trigram", "document")
    )
