"""Pre-tokenization rules and token lookup tables loaded from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from bazaarlens.llm.bpe_merges import MergeTable

# The word pattern that is built into the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The word pattern and normalizers for vocabularies that lowercase text and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin letters and common punctuation are already in NFC and are stable across Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024F\u2010-\u2027\u20AC]")


def _byte_characters() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    fallback_codes = count(256)
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def _word_pattern(config: dict) -> str:
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (normalizers, pattern) == (LOWERCASE_NORMALIZERS, WORD_PATTERN):
            return WORD_PATTERN
    raise ValueError("this normalizer and pre-tokenizer are not supported")


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"only BPE models without {', '.join(unsupported_options)} are supported"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the {decoder['type']} decoder is not supported")
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    if any(token[flag] for token in config["added_tokens"] for flag in flags):
        raise ValueError("added tokens must be matched as they are written")


class Vocabulary:
    """Encodes and decodes Arrow arrays. Truncation, padding and post-processing are not applied."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        self.pattern = regex.compile(_word_pattern(config))
        self.normalizer = tokenizers.Tokenizer.from_str(tokenizer_json).normalizer
        self.splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self.pattern.pattern), "removed", invert=True
        )
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        byte_to_char = _byte_characters()
        self.inner_symbols = np.array([vocab[char] for char in byte_to_char])
        self.final_symbols = np.array([vocab[char + suffix] for char in byte_to_char])
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        vocab_size = 1 + max((vocab | self.added).values())
        self.merges = MergeTable(
            vocab_size,
            [*self.inner_symbols.tolist(), *self.final_symbols.tolist()],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        token_bytes = [b""] * vocab_size
        for token, token_id in (vocab | self.added).items():
            is_byte_level = config["decoder"] and set(token) <= char_to_byte.keys()
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if config["decoder"] else b" "

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text that contains no added tokens.

        Non-Latin text falls back to the ``tokenizers`` package, which is slower but has the
        reference Unicode tables.
        """
        if not _NON_LATIN_PATTERN.search(text):
            return self.pattern.findall(text.lower() if self.normalizer else text)
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]

    def symbols(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the words' single-byte token ids, and the word offsets."""
        offsets = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        symbols = self.inner_symbols[word_bytes]
        symbols[offsets[1:] - 1] = self.final_symbols[word_bytes[offsets[1:] - 1]]
        return symbols, offsets

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is encoded once."""
        words, added_ids, text_offsets = [], [], [0]
        for text in texts.to_pylist():
            for i, part in enumerate(self.added_pattern.split(text)):
                if i % 2:
                    words.append(None)
                    added_ids.append(self.added[part])
                else:
                    words += self.words(part)
            text_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        tokens, offsets = self.merges.encode(*self.symbols(dict_encoded.dictionary))
        # Each added token gets its own entry in the lookup table of encoded words.
        added_indices = np.arange(len(added_ids))
        lookup_indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        lookup_indices[lookup_indices < 0] = (
            len(dict_encoded.dictionary) + added_indices
        )
        lookup_table = pa.ListArray.from_arrays(
            np.append(offsets, offsets[-1] + 1 + added_indices).astype(np.int32),
            np.append(tokens, added_ids).astype(np.int32),
        )
        word_tokens = lookup_table.take(lookup_indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(text_offsets), word_tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Tokens are joined with spaces if no decoder is configured."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        token_bytes = pa.ListArray.from_arrays(
            offsets, self.spellings.take(ids.flatten())
        )
        raw_texts = pc.binary_join(token_bytes, self.separator).to_pylist()
        return pa.array(
            [raw_text.decode(errors="replace") for raw_text in raw_texts], pa.string()
        )
