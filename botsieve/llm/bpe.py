"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Merges are applied with the segment trees in :mod:`botsieve.llm.merge_trees`. Only the file's normalizer and
pre-tokenizer run in the ``tokenizers`` library, so that its Unicode tables determine word boundaries. Texts are
first split into chunks at spaces, and each worker caches the encoding of distinct chunks up to a size limit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from botsieve.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    sizes_to_offsets,
    find_positions,
)
from botsieve.llm.merge_trees import MergeTable
from botsieve.llm.tasks import to_utf8_bytes, with_computed_columns

MAX_FILE_BYTES = 64 << 20

_MAX_CACHE_BYTES = 24 << 20
_MERGE_BATCH_BYTES = 1 << 17
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    ): byte
    for byte in range(256)
}


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text`` without adding special tokens. Nulls yield no tokens."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        docs,
        lambda texts: [tokenizer_bc.value.encode(texts)],
        "token_ids array<int>",
        to_utf8_bytes("text"),
    )


def decode(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``. Null lists, null ids and unknown ids decode to empty text."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    valid_ids = expr(
        f"filter(coalesce(token_ids, array()), id -> id BETWEEN 0 AND {tokenizer.size - 1})"
    )
    return with_computed_columns(
        encoded_df,
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded string",
        valid_ids,
    )


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one pass to show the text as a model will see it."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)]

    return with_computed_columns(
        docs,
        encode_and_decode,
        "token_ids array<int>, decoded string",
        to_utf8_bytes("text"),
    )


class BytePairTokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. A space after a visible character ends a word."""

    def __init__(self, config: Mapping):
        _check_supported(config)
        model = config["model"]
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))
        self._inner_symbols, self._final_symbols = (
            np.array(
                [
                    vocab.get(chr(code) + suffix, -1)
                    for code in range(ord(max(_CHAR_TO_BYTE)) + 1)
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._decodes_bytes = config["decoder"] is not None
        self._spellings = _spellings(vocab | self._special, self._decodes_bytes)
        self._text_steps = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )
        self._known_chunks = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a ``tokenizer.json`` of at most ``MAX_FILE_BYTES``, which limits the broadcast size."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        return cls(json.loads(Path(path).read_bytes()))

    @property
    def size(self) -> int:
        """The number of token ids."""
        return len(self._spellings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(chunk_offsets.searchsorted(offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, including special tokens. Without a decoder, tokens are joined with spaces."""
        tokens = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]),
            self._spellings.take(ids.flatten()),
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        cache_indices = find_positions(self._known_chunks, chunks)
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_chunks) + np.arange(
            len(uncached)
        )
        encoded = [
            self._encode_chunks(uncached[batch_slice])
            for batch_slice in bounded_slices(uncached, _MERGE_BATCH_BYTES)
        ]
        ids = pa.concat_arrays([self._known_ids, *encoded])
        if ids.nbytes + self._known_chunks.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        split_special, normalize, pre_tokenize = self._splitters
        words = []
        special_ids_by_index = {}
        chunk_offsets = [0]
        for chunk in chunks.to_pylist():
            for part in split_special(chunk.decode(errors="replace")):
                if part in self._special:
                    special_ids_by_index[len(words)] = self._special[part]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            chunk_offsets.append(len(words))

        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._final_symbols[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, offsets = self._merges.apply(
            symbols[symbols >= 0], sizes_to_offsets(symbols >= 0)[offsets]
        )
        return pa.ListArray.from_arrays(offsets[chunk_offsets], tokens.astype(np.int32))

    @cached_property
    def _splitters(self) -> tuple[Callable, Callable, Callable]:
        preprocessor = tokenizers.Tokenizer.from_str(self._text_steps)
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        normalize = (
            str
            if preprocessor.normalizer is None
            else preprocessor.normalizer.normalize_str
        )
        return (
            re.compile(f"({special_pattern})").split,
            normalize,
            preprocessor.pre_tokenizer.pre_tokenize_str,
        )


def _spellings(vocab: Mapping[str, int], as_bytes: bool) -> pa.Array:
    """Build the decoding table, which maps each id to its token's byte-level decoding or else to the token itself."""
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_level = as_bytes and set(token) <= _CHAR_TO_BYTE.keys()
        token_bytes[token_id] = (
            bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "no byte-level pre-tokenizer": all(
            step.get("type") != "ByteLevel" for step in steps
        ),
        "add_prefix_space": any(step.get("add_prefix_space") for step in steps),
        "a decoder that is not byte-level": (config["decoder"] or {}).get(
            "type", "ByteLevel"
        )
        != "ByteLevel",
        "added tokens with spaces": any(
            " " in token["content"] for token in config["added_tokens"]
        ),
        **{option: model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS},
        **{
            option: any(token[option] for token in config["added_tokens"])
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    if unsupported := [reason for reason, applies in checks.items() if applies]:
        raise ValueError(
            f"This tokenizer is not supported, as it has {', '.join(unsupported)}"
        )
