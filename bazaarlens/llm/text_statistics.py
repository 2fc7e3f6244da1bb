"""Word, character and line counts, each computed in time roughly linear in the text length."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bazaarlens.llm.columns import WORD_PATTERN, evaluate_once, count_matches

SYMBOL_PATTERN = "[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
WINDOW_WORDS = 5

# List letters explicitly: Java uses a lookup table for those but tests ranges one by one.
_LOWERCASE_RUN_PATTERN = rf"[{string.ascii_lowercase} \n]+"
_CONTROL_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r]"


def _split_words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches via a single-character split, which needs no regex."""
    return array_remove(
        split(regexp_replace(text, _CONTROL_WHITESPACE_PATTERN, " "), " "), ""
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of windows that occur more than once."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry.window == get(sorted_entries, i - 1).window)
            | (entry.window == get(sorted_entries, i + 1).window),
        )

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return sort_array(
        evaluate_once(sort_array(entries), find_adjacent_duplicates).start
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the given sorted start positions."""
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that occur more than once, comparing windows by 64-bit hash."""
    window_hashes = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: xxhash64(
            *[words[start + offset] for offset in range(WINDOW_WORDS)]
        ),
    )

    def count_repeated(hashes: Column) -> Column:
        n_covered = evaluate_once(_repeated_window_starts(hashes), _count_covered_words)
        return when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)

    return when(
        size(words) > WINDOW_WORDS, evaluate_once(window_hashes, count_repeated)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    ``n_words`` and ``word_chars`` count words and their code points; ``n_symbols``, ``n_capitals``
    and ``n_non_letters`` count characters; ``n_lines`` counts lines with a word and
    ``n_dup_lines`` those that duplicate an earlier line; ``n_repeat_words`` counts the words in
    five-word windows that occur more than once, including the first occurrence.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        non_lowercase = parts.unusual
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(non_lowercase, SYMBOL_PATTERN),
            "n_capitals": count_matches(non_lowercase, UPPERCASE_PATTERN),
            "n_non_letters": count_matches(non_lowercase, NON_LETTER_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    parts = struct(
        _split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, _LOWERCASE_RUN_PATTERN, "").alias("unusual"),
    )
    return evaluate_once(parts, compute_counts)
