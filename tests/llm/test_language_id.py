import random
import string
import zlib
from itertools import combinations

import numpy as np
import pytest

from bazaarlens.llm.jobs import language_predictions
from bazaarlens.llm.language_id import (
    decode_margins,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.llm import support
from tests.support import rows, sample_dir, sorted_rows


def make_synthetic_text(language: int, seed: int, num_words: int = 60) -> str:
    """Generate text in a synthetic language with its own syllable set."""
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=2)) for _ in range(25)
    ]
    text_rng = random.Random(seed)
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def test_held_out_accuracy_and_no_data_leakage(spark, tmp_path):
    documents = {row["doc_id"]: row for row in support.read_sample_table("documents")}
    held_out_ids = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = sorted(language_predictions(spark, sample_dir("sf0.01")).collect())
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98 and all(
        0 <= row.score <= 1 for row in predictions
    )

    for doc_id in held_out_ids:
        documents[doc_id] |= {"lang": "xx", "source": None}
    rerun_predictions = language_predictions(
        spark, support.write_documents(tmp_path, documents.values())
    )
    assert sorted(rerun_predictions.collect()) == predictions


def test_identifies_many_languages_and_flags_unknown_script(spark):
    train_records = [
        support.make_document(n, make_synthetic_text(n % 20, n), f"l{n % 20}")
        for n in range(600)
    ]
    model = fit_language_model(
        support.make_documents_df(spark, train_records), max_rows_per_language=20
    )
    texts = [
        make_synthetic_text(language, 1000 + language) for language in range(20)
    ] + ["ж"]
    predictions = identify_languages(
        support.make_documents_df(spark, support.make_documents(texts)), model
    )
    *known, unknown = sorted_rows(predictions, "doc_id", "lang_pred", "ambiguous")
    assert known == [(language, f"l{language}", False) for language in range(20)]
    assert unknown[2] is True


@pytest.mark.parametrize("languages", [4, 6, 7, 50])
def test_corrects_single_bit_errors(languages):
    codewords = make_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= 4
    weights = np.full(codewords.shape, 1 / codewords.shape[1])
    for bit in range(codewords.shape[1]):
        margins = 5.0 * codewords
        margins[:, bit] *= -1
        assert (
            decode_margins(margins, codewords, weights).argmax(axis=1)
            == range(languages)
        ).all()


def test_handles_edge_case_rows(spark):
    records = support.make_edge_case_documents() + [
        support.make_document(20, "12 + 3 😀"),
        support.make_document(21, make_synthetic_text(1, 1), "xx"),
    ]
    docs = support.with_conflicting_columns(support.make_documents_df(spark, records))
    predictions = identify_languages(docs, fit_language_model(docs))
    assert predictions.count() == len(records)
    assert sorted_rows(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score", "ambiguous"
    ) == [(doc_id, 0.0, True) for doc_id in (None, 1, 2, 3, 20)]
    assert set(rows(predictions.filter("doc_id BETWEEN 4 AND 9"), "lang_pred")) == {
        ("en",)
    }


def test_single_language_and_empty_input(spark):
    empty_df = support.make_documents_df(spark, [])
    docs = support.make_documents_df(spark, support.make_documents(["a word"]))
    assert rows(identify_languages(docs, fit_language_model(docs))) == [
        (0, "en", 1.0, False)
    ]
    untrained_model = fit_language_model(empty_df)
    assert rows(identify_languages(docs, untrained_model)) == [(0, "und", 0.0, True)]
    assert identify_languages(empty_df, untrained_model).collect() == []
