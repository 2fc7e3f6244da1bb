import hashlib
import json
import os
import random
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bazaarlens.llm.bpe import decode_documents, encode_documents, load_vocabulary
from bazaarlens.llm.jobs import token_report
from tests.llm import support
from tests.support import physical_plan, rows, sample_dir, sorted_rows

FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        " ",
        "\n",
        "Σ",
        "e\u0301",
    ]
)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return load_vocabulary(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.decode(ids).to_pylist() == decoded


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.text() | st.text("aab.!0") | FRAGMENTS).map("".join), max_size=4
    )
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_matches_reference_on_low_code_points_in_mixed_contexts(both):
    assert_matches_reference_tokenizer(
        both, [f"A{c}b 1{c}{c}2 !{c} {c}'s" for c in map(chr, range(0x3100))]
    )


def test_matches_reference_on_repeated_characters_and_long_words(both):
    rng = random.Random(0)
    runs = [
        unit * count
        for unit in ("a", "ha", "!", ".", " ", "😀")
        for count in range(1, 140)
    ]
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=n)) for n in [*range(200), 20_000]
    ]
    assert_matches_reference_tokenizer(both, runs + random_words)


def test_verification_flags_exactly_the_incorrect_merge_proposals(both):
    vocabulary, merges = both[0], both[0].merges
    words = pa.array(sorted(set(vocabulary.words(support.prose(0, 3000)))))
    symbols, offsets = vocabulary.symbols(words)
    word_ids = np.arange(len(words)).repeat(np.diff(offsets))
    proposal = merges.propose(symbols, offsets[:-1])
    mismatched = set(word_ids[proposal != merges.merge_short_words(symbols, word_ids)])
    assert set(merges.failing_words(proposal, word_ids)) == mismatched and 0 < len(
        mismatched
    ) < len(words)


def test_token_report_matches_reference_on_sample_data(spark):
    reference = Tokenizer.from_file(tokenizer_path())

    def build_expected_row(row):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs],
        )

    report = token_report(spark, sample_dir("sf0.01"))
    assert sorted_rows(report) == sorted(
        map(build_expected_row, support.read_sample_table("documents"))
    )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    vocabulary = load_vocabulary(tokenizer_path("byte_bpe_50k.json"))
    records = support.make_edge_case_documents()
    docs = support.with_conflicting_columns(support.make_documents_df(spark, records))
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    assert "Exchange" not in physical_plan(decoded)
    assert Counter(rows(decoded)) == Counter(
        (row["doc_id"], row["text"] or "") for row in records
    )

    invalid_rows = [(1, None), (2, [-1, None, 0, 10**6])]
    invalid_df = spark.createDataFrame(invalid_rows, "doc_id int, ids array<int>")
    assert sorted_rows(decode_documents(invalid_df, vocabulary)) == [(1, ""), (2, "!")]
    assert encode_documents(docs.limit(0), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_file(tmp_path):
    definition = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(definition | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        load_vocabulary(str(tmp_path / "other.json"))
