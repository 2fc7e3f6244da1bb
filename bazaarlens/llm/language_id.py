"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit splits the languages into two classes. A naive Bayes
classifier over hashed byte n-grams predicts each bit. Loss-weighted decoding (Escalera, Pujol and
Radeva, 2010) then picks the codeword with the lowest loss, weighting each bit by its classifier's
accuracy on that language. This lets the remaining bits correct a mispredicted one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, make_valid_utf8

from bazaarlens.llm.batches import map_texts, slice_batches
from bazaarlens.llm.sampling import sample_per_label
from bazaarlens.llm.small_tables import create_inline_table
from bazaarlens.runtime.scratch import temporary_tables

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
BUCKET_BITS = 17
MAX_EXHAUSTIVE_LANGUAGES = 6

# One odd multiplier for each n-gram length from 1 to 4 bytes.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_WINDOW_BYTES = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. ``codewords`` (-1 or 1) and ``trust`` (bit reliability) have one
    row per language and one column per bit; ``weights`` has one row per n-gram bucket.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def make_codewords(n_langs: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or the best-separated of 50 random codes."""
    if n_langs <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_langs - 1, 0))
        return 2 * (splits >> np.arange(n_langs)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.resize([1, -1], (n_langs, 1)).repeat(
        math.ceil(10 * math.log2(n_langs)), axis=1
    )
    candidates = (rng.permuted(balanced, axis=0) for _ in range(50))
    return min(
        candidates, key=lambda code: (code @ code.T)[np.triu_indices(n_langs, 1)].max()
    )


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Deduplicate the words in ``text`` and yield n-gram hash buckets one window at a time."""
    words = dict.fromkeys(text.lower().encode().translate(_NON_LETTER_TO_SPACE).split())
    content = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    for start in range(0, len(content), _WINDOW_BYTES):
        window = content[start : start + _WINDOW_BYTES + len(_HASH_MULTIPLIERS) - 1]
        ngrams, hashes = window.astype(np.uint32), []
        for length, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
            hashes.append(ngrams[:_WINDOW_BYTES] * multiplier)
            ngrams = ngrams[:-1] << 8 | window[length:]
        yield np.concatenate(hashes) >> 32 - BUCKET_BITS


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute per-bit log-odds for each text, damped because overlapping n-grams are correlated."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for margin, text in zip(margins, texts.to_pylist()):
        ngram_count = 0
        for buckets in _ngram_buckets(text):
            margin += np.einsum("ij->j", weights.take(buckets, axis=0))
            ngram_count += len(buckets)
        margin /= math.sqrt(ngram_count)
    return margins


def decode_margins(
    margins: np.ndarray, codewords: np.ndarray, trust: np.ndarray
) -> np.ndarray:
    """Convert each row of bit margins to language scores: softmax of the negated weighted loss."""
    loss = np.logaddexp(0, -margins) @ (trust * (codewords > 0)).T
    loss += np.logaddexp(0, margins) @ (trust * (codewords < 0)).T
    likelihood = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return likelihood / likelihood.sum(axis=1, keepdims=True)


def _ngram_counts(sample: DataFrame) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for label in batch["label"].unique():
                counts = np.zeros(1 << BUCKET_BITS, np.int64)
                for text in (
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                ):
                    for buckets in _ngram_buckets(text):
                        np.add.at(counts, buckets, 1)
                seen_buckets = np.flatnonzero(counts)
                columns = [
                    pa.repeat(label, len(seen_buckets)),
                    seen_buckets,
                    counts[seen_buckets],
                ]
                yield pa.record_batch(columns, ["label", "bucket", "n"])

    partial = sample.select("label", "text").mapInArrow(
        count_ngrams, "label string, bucket long, n long"
    )
    return partial.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def _bit_weights(
    counts: DataFrame, totals: dict[str, int], codewords: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's log frequency ratio between the two classes of each bit.

    A class uses the maximum relative frequency among its languages, because a mean would dilute
    n-grams that are specific to one language.
    """
    rows = zip(totals, totals.values(), codewords.tolist())
    languages = create_inline_table(
        counts.sparkSession, rows, "label string, total long, code array<int>"
    )
    smoothing = 1 / np.median(list(totals.values()))

    def rate_sql(bit: int, sign: int) -> str:
        return f"(max(if(code[{bit}] = {sign}, n / total, 0D)) + {smoothing}D)"

    ratios = [
        expr(f"ln({rate_sql(bit, 1)} / {rate_sql(bit, -1)})")
        for bit in range(codewords.shape[1])
    ]
    table = (
        counts.join(broadcast(languages), "label")
        .groupBy("bucket")
        .agg(array(*ratios).cast("array<float>").alias("weights"))
        .toArrow()
    )
    weights = np.zeros((1 << BUCKET_BITS, len(ratios)), np.float32)
    fitted_weights = (
        pc.list_flatten(table["weights"]).to_numpy().reshape(-1, len(ratios))
    )
    weights[table["bucket"].to_numpy()] = fitted_weights
    return weights


def _estimate_bit_reliability(
    sample: DataFrame, languages: tuple, codewords: np.ndarray, weights: np.ndarray
):
    """Estimate each bit's accuracy on each language, normalized to sum to one per language."""

    def predict_bits(texts: pa.Array) -> list[pa.Array]:
        return [pa.array((_margins(texts, weights) > 0).tolist(), pa.list_(pa.bool_()))]

    bits = range(codewords.shape[1])
    rate_exprs = [expr(f"(count_if(bits[{bit}]) + 1) / (count(*) + 2)") for bit in bits]
    predictions = map_texts(sample, predict_bits, {"bits": "array<boolean>"}, "label")
    rates_by_language = dict(
        predictions.groupBy("label").agg(array(*rate_exprs)).collect()
    )
    positive_rates = np.array([rates_by_language[language] for language in languages])
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, max_rows_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on at most ``max_rows_per_language`` untruncated texts per ``lang`` value.

    Rows with a null language or no letters are ignored, and duplicate rows count once.
    """
    labeled_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    ).select(
        "doc_id", col("lang").alias("label"), make_valid_utf8("text").alias("text")
    )
    with temporary_tables(docs.sparkSession, "language-sample") as materialize_temp:
        sample = materialize_temp(
            sample_per_label(labeled_docs, max_rows_per_language, materialize_temp)
        )
        counts = materialize_temp(_ngram_counts(sample))
        totals = dict(sorted(counts.groupBy("label").sum("n").collect()))
        languages = tuple(totals)
        codewords = make_codewords(len(totals))
        if len(languages) < 2:
            return LanguageModel(
                languages, codewords, np.zeros((1 << BUCKET_BITS, 0)), codewords
            )
        weights = _bit_weights(counts, totals, codewords)
        reliability = _estimate_bit_reliability(sample, languages, codewords, weights)
    return LanguageModel(languages, codewords, weights, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row.

    A prediction is ambiguous if the top two scores differ by less than ``min_gap``. Ties go to
    the first language in code point order. If the text is null or has no letters, or the model
    has no languages, the prediction is ``und`` and ambiguous, with score 0. Predictions use the
    full text and no other column; duplicate rows and rows with a null id are processed normally.
    """
    labels = np.array([UNDETERMINED, *model.languages], dtype=object)

    def predict(texts: pa.Array) -> list[pa.Array]:
        scores = np.zeros((len(texts), 1 + len(labels)))
        if model.languages:
            margins = _margins(texts, model.weights)
            scores[:, 1:-1] = decode_margins(margins, model.codewords, model.trust)
        scores[
            ~pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        second_best, best = np.sort(scores)[:, -2:].T
        predictions = pa.array(labels[scores.argmax(axis=1)], pa.string())
        return [
            predictions,
            pa.array(best.round(9)),
            pa.array(best - second_best < min_gap),
        ]

    output_schema = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
    return map_texts(docs, predict, output_schema)
