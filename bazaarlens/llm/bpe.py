"""Byte-pair encoding (BPE) and decoding of documents, matching the ``tokenizers`` library.

Both run in a single pass without a shuffle. See ``bpe_merges`` for the algorithm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from bazaarlens.llm.batches import map_texts
from bazaarlens.llm.bpe_vocabulary import Vocabulary

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_DECODE_BATCH_ROWS = 256


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizer.json``, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.

    The file is read once, on this machine; executors receive its tables with the job.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or its folder in the variable TOKENIZER_DIR"
        )
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return Vocabulary(tokenizer_path.read_text("utf-8"))


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and optionally ``decoded`` text.

    Text is not truncated. No special tokens are added, but those already in the text map to their
    ids. Null and empty texts produce no tokens. Duplicate rows and rows with a null id are encoded
    like any other, and extra columns are ignored.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if decoded else [ids]

    output_types = {"ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    return map_texts(docs, encode_batch, output_types)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, ids = batch.slice(start, _DECODE_BATCH_ROWS).columns
                yield pa.record_batch(
                    [doc_ids, vocabulary.decode(ids)], ["doc_id", "decoded"]
                )

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.spellings) - 1)
    )
    tokens_df = encoded_df.select("doc_id", coalesce(valid_ids, array()).alias("ids"))
    return tokens_df.mapInArrow(
        decode_batches, f"doc_id {tokens_df.dtypes[0][1]}, decoded string"
    )
