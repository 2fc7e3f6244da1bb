"""Compression-based quality classifier: good text compresses better with a good-text dictionary.

One Zstandard dictionary is trained on good documents and one on bad documents. A text's advantage
is its compressed size with the bad dictionary minus that with the good one, divided by its raw
size. Isotonic regression, fitted on held-out labelled documents, calibrates this to a probability.

The labelled documents are split into two folds, and each calibrates the dictionaries trained on the
other. Scores average both models, so every label is used for both training and calibration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from bazaarlens.llm.batches import map_texts
from bazaarlens.llm.columns import text_or_empty
from bazaarlens.llm.dictionaries import make_compressor, train_dictionary
from bazaarlens.llm.sampling import sample_per_label
from bazaarlens.runtime.concurrency import run_concurrently
from bazaarlens.runtime.scratch import temporary_tables

COMPRESSION_LEVEL = 3
# Large enough for the common words of several languages.
DICTIONARY_BYTES = 440 * 1024
BLOCK_BYTES = 1024
# Weight of the uncalibrated advantage in the score, to break ties within an isotonic step.
_TILT = 0.001


def _split_into_blocks(content: bytes) -> list[bytes]:
    """Split into equal blocks, so back-references in a long text do not outweigh the dictionary."""
    n_blocks = math.ceil(len(content) / BLOCK_BYTES)
    offsets = [len(content) * i // n_blocks for i in range(1, n_blocks + 1)]
    return [content[start:end] for start, end in pairwise([0, *offsets])]


@dataclass(frozen=True)
class DictionaryPair:
    """Two dictionaries and the knots of the calibration curve from advantage to probability."""

    good: bytes
    bad: bytes
    curve: Sequence[tuple[float, float]] = ()

    def advantages(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes the good dictionary saves over the bad one, per byte of each text."""
        contents = texts.cast(pa.binary()).to_pylist()
        text_blocks = [_split_into_blocks(content) for content in contents]

        def compressed_sizes(dictionary: bytes) -> np.ndarray:
            compress = make_compressor(
                dictionary, COMPRESSION_LEVEL, write_dict_id=False
            ).compress
            return np.array(
                [
                    sum(len(compress(block)) for block in blocks)
                    for blocks in text_blocks
                ]
            )

        return (compressed_sizes(self.bad) - compressed_sizes(self.good)) / [
            len(content) or 1 for content in contents
        ]

    def probabilities(self, advantages: np.ndarray) -> np.ndarray:
        """Map each advantage to the probability that the text is good, or 0.5 if uncalibrated."""
        return np.interp(advantages, *np.transpose(self.curve or [(0.0, 0.5)]))


CompressionModel = Sequence[DictionaryPair]


def isotonic_curve(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[tuple[float, float]]:
    """Fit an isotonic regression by pooling adjacent violators and return each step's endpoints.

    Labels are smoothed away from 0 and 1, more strongly for smaller classes.
    """
    n_good = labels.sum()
    targets = np.where(
        labels, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    steps = []
    for i in np.lexsort([-targets, values]):
        start, total, weight = values[i], targets[i] * weights[i], weights[i]
        while steps and steps[-1][2] / steps[-1][3] >= total / weight - 1e-12:
            start, _, prev_total, prev_weight = steps.pop()
            total, weight = total + prev_total, weight + prev_weight
        steps.append((start, values[i], total, weight))
    return [
        (float(end), float(total / weight))
        for *ends, total, weight in steps
        for end in ends
    ]


def _fit_dictionary_pair(teaching: DataFrame, unseen: DataFrame) -> DictionaryPair:
    """Train dictionaries on ``teaching`` and calibrate them on the held-out fold ``unseen``."""

    def train_for_class(is_good: bool) -> bytes:
        contents = teaching.filter(col("label") == is_good).select(
            col("text").cast("binary")
        )
        return train_dictionary(contents, DICTIONARY_BYTES)

    pair = DictionaryPair(good=train_for_class(True), bad=train_for_class(False))
    scored = map_texts(
        unseen.withColumn("class", struct("label", "label_rows")),
        lambda texts: [pa.array(pair.advantages(texts))],
        {"advantage": "double"},
        key="class",
    )
    points = sorted(scored.select("class.*", "advantage").collect())
    label, class_size, advantage = np.array(points, dtype=float).reshape(-1, 3).T
    is_good = label == 1
    weights = class_size / np.where(is_good, is_good.sum(), (~is_good).sum())
    return replace(pair, curve=isotonic_curve(advantage, is_good, weights))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int = 2000
) -> CompressionModel:
    """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``max_rows_per_class`` documents are sampled per class, and calibration reweights them
    to the original class sizes. Identical texts are assigned to the same fold. Other quality
    values, null ids and labels without a document are ignored; duplicate rows count once.
    With no labels every score is 0.5, and with a single class all scores are biased towards it.
    """
    labelled = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", (col("quality") == 1).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    with temporary_tables(docs.sparkSession, "quality-sample") as store:
        sampled_labels = sample_per_label(store(labelled), max_rows_per_class, store)
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        sample = store(texts.join(broadcast(sampled_labels), "doc_id").distinct())
        is_even = xxhash64("text") % 2 == 0
        even = sample.filter(is_even)
        odd = sample.filter(~is_even)
        fit_tasks = {
            "even": partial(_fit_dictionary_pair, even, odd),
            "odd": partial(_fit_dictionary_pair, odd, even),
        }
        return tuple(run_concurrently(docs.sparkSession, fit_tasks).values())


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return ``doc_id``, ``advantage`` and ``score`` (probability of good quality) for each row.

    Scores depend only on the text, which is read in full. Null and empty texts are scored at zero
    advantage. Duplicate rows and rows with a null id are scored normally. Empty input gives an
    empty result, and extra columns are ignored.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        advantages = [pair.advantages(texts) for pair in model]
        probabilities = [
            pair.probabilities(values) for pair, values in zip(model, advantages)
        ]
        advantage = np.mean(advantages, axis=0)
        probability = np.mean(probabilities, axis=0)
        score = (1 - _TILT) * probability + _TILT * (1 + np.tanh(advantage)) / 2
        return [pa.array(advantage), pa.array(score)]

    return map_texts(docs, score_batch, {"advantage": "double", "score": "double"})
