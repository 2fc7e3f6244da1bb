"""All credentials in this file are fake test data."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bazaarlens.llm.jobs import secret_report
from bazaarlens.llm.secret_scan import RULES, SecretRule, candidate_rules, scan_secrets
from bazaarlens.llm.trigrams import MATCH_ALL, TrigramQuery, trigram_query
from tests.llm import support
from tests.support import physical_plan, rows, sorted_rows

FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "secret",
        "TOKEN",
        "api_key",
        "ApiKey",
        "to\u212aen",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "0123abcd",
        "EXAMPLE0",
        "x/y+z",
        "short",
    ],
    "ghp_" + "x" * 36,
    "xoxb-0000000000-made-up",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==",
    "https://user:made-up@host.example",
    "Authorization: Bearer made-up-made-up-made-up",
]


def brute_force_spans(text):
    matches = [
        (match.start(rule.group), rule_index, match.end(rule.group))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(
        (RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in support.ascii_lower(text)
    return {"AND": all, "OR": any}[query.operator](
        matches_query(term, text) for term in query.terms
    )


def test_indexed_scan_matches_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)]
    texts.append("😀 token=0123456789abcdef " * 20_000)
    records = (
        support.make_documents(texts)
        + support.make_edge_case_documents()
        + support.read_sample_table("documents")
    )
    records += records[:50] + [support.make_document(None, text) for text in texts[:50]]
    scanned_df = scan_secrets(
        support.with_conflicting_columns(support.make_documents_df(spark, records))
    )
    assert "Python" not in physical_plan(scanned_df)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in scanned_df.collect()
    )
    assert actual == Counter(
        (row["doc_id"], brute_force_spans(row["text"])) for row in records
    )


def test_report_matches_hand_computed_values(spark, tmp_path):
    texts = [
        None,
        '😀 token = "0123456789abcdef" AKIAEXAMPLE0EXAMPLE xoxb-0000000000 secret=short',
    ]
    report_df = secret_report(
        spark, support.write_documents(tmp_path, support.make_documents(texts))
    )
    hashed_spans = "assign:2:27,hex:11:27,access:29:48"
    assert sorted_rows(report_df) == [
        (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(hashed_spans.encode()).hexdigest(),
            f"{hashed_spans},slack:49:64",
        ),
    ]


def test_assignment_span_starts_at_key_but_min_length_applies_to_value(spark, tmp_path):
    expected = {
        "é API_KEY : 'made-up-1234'": (1, "assign:2:25"),
        "password = made-up-123": (0, ""),
        "token=token = made-up-1234": (0, ""),
        "secret=x token=AKIAEXAMPLE0EXAMPLE": (1, "assign:9:34,access:15:34"),
        "https://user:made-up@host.example": (0, "url_password:13:20"),
    }
    data_dir = support.write_documents(tmp_path, support.make_documents(list(expected)))
    actual = sorted_rows(secret_report(spark, data_dir), "doc_id", "n_assign", "spans")
    assert [row[1:] for row in actual] == list(expected.values())


def test_trigram_queries_for_simple_patterns():
    assert trigram_query("AKIA[A-Z0-9]+") == TrigramQuery("AND", ("aki", "kia"))
    assert trigram_query("ab[cd]").trigrams() == {"abc", "abd"}
    for pattern in (
        "[0-9a-f]{16,}",
        "abc|d",
        "(abc)*",
        r"\p{L}abc",
        "[a[b]]cde",
        "(?iu)token",
    ):
        assert trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.text("abC", min_size=1, max_size=4)
    | st.sampled_from(["[ab]", "[^a]", "[a-z]", ".", "é"]),
    lambda inner: st.lists(inner, min_size=2, max_size=3).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(lambda parts: f"({'|'.join(parts)})")
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{2,5}", "{4}"]),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_candidates_must_contain_required_trigrams(spark):
    records = enumerate(["saki", "KIA AKI", "ak", ""])
    texts_df = spark.createDataFrame(records, "document int, text string")
    assert rows(candidate_rules(texts_df, {4: trigram_query("AKIA")})) == [(1, [4])]


def test_scan_handles_single_rule_and_empty_input_but_requires_rules(spark):
    docs_df = support.make_documents_df(spark, support.make_documents(["pin 1234"]))
    for pattern, start in ((r"\d+", 4), (r"pin \d+", 0)):
        assert rows(scan_secrets(docs_df, [SecretRule("pin", pattern)])) == [
            (0, [("pin", start, 8)])
        ]
    assert scan_secrets(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least one rule"):
        scan_secrets(docs_df, [])
