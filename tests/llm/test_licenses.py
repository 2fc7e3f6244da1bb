import re
from collections import Counter

import pytest

from bazaarlens.llm.jobs import license_report
from bazaarlens.llm.license_templates import LICENSE_WORD_PATTERN, TEMPLATES, Template
from bazaarlens.llm.licenses import scan_licenses
from tests.llm import support
from tests.support import physical_plan, sorted_rows

EDGE_CASE_TEXTS = [
    "MIT License",
    "mit\n\n-- LICENSE; mit mit license license, Apache_License",
    "general public general public license mit",
    "Apache License, Version 2.0 stands at the very start",
    "mit licenses, admit license, mit\xa0license, mİt license, license mit",
    "under the terms of the GNU Lesser General Public License",
    "Permission to use, copy, modify, but never to sell this software",
    "mit license " * 3000,
]


def brute_force_notices(text):
    words = re.findall(LICENSE_WORD_PATTERN, support.ascii_lower(text))
    words_by_pos = dict(enumerate(words))
    matches = []
    for template_id, template in enumerate(TEMPLATES):
        keywords = [(offset, template.words[offset]) for offset in template.key_offsets]
        starts = [
            pos - keywords[0][0]
            for pos, word in words_by_pos.items()
            if word == keywords[0][1]
        ]
        matches += [
            (max(start, 0), template_id)
            for start in starts
            if all(
                words_by_pos.get(start + offset) == word for offset, word in keywords
            )
        ]
    return len(words), tuple(sorted(matches))


@pytest.mark.parametrize("rare_words", [1, 3])
def test_indexed_scan_matches_brute_force(spark, rare_words):
    records = (
        support.read_sample_table("documents")
        + support.make_documents(EDGE_CASE_TEXTS)
        + support.make_edge_case_documents()
    )
    docs = support.with_conflicting_columns(
        support.make_documents_df(spark, records + records[-20:])
    )
    scanned = scan_licenses(docs, rare_words=rare_words)
    assert "Python" not in physical_plan(scanned)
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((notice.start, notice.template) for notice in row.notices),
        )
        for row in scanned.collect()
    ) == Counter(
        (row["doc_id"], *brute_force_notices(row["text"]))
        for row in records + records[-20:]
    )


def test_report_matches_expected_values(spark, tmp_path):
    texts = [
        None,
        "See the MIT License or the GNU General-Public-License. All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
    ]
    report = license_report(
        spark, support.write_documents(tmp_path, support.make_documents(texts))
    )
    assert sorted_rows(report) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 13, 2, 2, 7, "gpl,mit", "all-rights-reserved,gpl,mit", 1.0),
        (2, 7, 0, None, None, "", "cc-by-nc", 1.0),
    ]


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    texts = [
        "the acme terms apply",
        "the acme terms",
        "acme terms apply",
        *["the"] * 30,
    ]
    docs = support.make_documents_df(spark, support.make_documents(texts))
    scanned = scan_licenses(docs, [Template("acme", "the [Acme terms] apply")])
    scores = {
        row.doc_id: notice.score for row in scanned.collect() for notice in row.notices
    }
    assert 1 == scores[0] > scores[2] > scores[1] > 0.5 and len(scores) == 3


def test_word_pattern_has_no_character_ranges():
    assert re.fullmatch(r"\[\^(\\x[0-7][0-9A-F])+\]\+", LICENSE_WORD_PATTERN)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    characters = [*map(chr, range(0x180)), "\u2028", "\u212a", "\u3000", "漢", "😀"]
    expected = {
        f"MIT{char}license": (2, 1) if char.isascii() and not char.isalnum() else (1, 0)
        for char in characters
    } | dict.fromkeys([None, "", " -\n"], (0, 0))
    records = support.make_documents(expected) * 2 + [
        support.make_document(None, "MIT license")
    ]
    scanned = scan_licenses(support.make_documents_df(spark, records)).collect()
    assert Counter(
        (row.doc_id, row.n_words, len(row.notices)) for row in scanned
    ) == Counter((row["doc_id"], *expected[row["text"]]) for row in records)


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("vague", "nothing is mandatory")


def test_empty_input(spark):
    assert scan_licenses(support.make_documents_df(spark, [])).collect() == []
