"""Encode texts as token IDs using a ``tokenizers`` tokenizer file.

Each text's token IDs are passed between Spark and Python as one binary value of little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mealmill.functions.text import WHITE_SPACE
from mealmill.llm.corpus import share
from mealmill.llm.words import (
    Runs,
    as_binary,
    is_byte_in,
    apply_text_udf,
    hash_spans,
    text_bytes,
)

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MEMO_BYTES = 24 << 20
ENCODE_BYTES = 4 << 20

_PIECES_PER_CALL = 128
_SLOT_BITS = 22
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,"

# An optional space followed by Latin, Greek or Cyrillic letters, which all regex engines classify the same way.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"


class _TokenCache:
    """Cache of token ``ids`` by text piece. Each piece hashes to two slots, either of which may hold its cache index.

    Lookups compare the full piece, so a collision on both slots only causes re-encoding. Index 0 marks an empty slot.
    """

    def __init__(self):
        self.ids = self._pieces = pa.array([b""], pa.binary())
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)

    def places(
        self, pieces: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.BinaryArray]
    ) -> np.ndarray:
        """Return each piece's index in ``ids``, valid until the next call. Each distinct cache miss is encoded once."""
        self._make_room()
        data, offsets = text_bytes(pieces)
        slots = (
            hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
            & len(self._slots) - 1
        )
        indices = self._slots.take(slots)
        misses = self._mismatches(pieces, indices)
        indices[misses] = self._slots[slots[misses] ^ 1]
        misses = misses[self._mismatches(pieces.take(misses), indices[misses])]

        dict_encoded = pieces.take(misses).dictionary_encode()
        indices[misses] = len(self.ids) + dict_encoded.indices.to_numpy()
        self.ids = pa.concat_arrays([self.ids, encode(dict_encoded.dictionary)])
        self._pieces = pa.concat_arrays([self._pieces, dict_encoded.dictionary])
        target_slots = slots[misses] ^ (self._slots[slots[misses]] > 0)
        is_free = self._slots[target_slots] == 0
        self._slots[target_slots[is_free]] = indices[misses[is_free]]
        return indices

    def _mismatches(self, pieces: pa.BinaryArray, indices: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            pc.not_equal(self._pieces.take(indices), pieces).to_numpy(
                zero_copy_only=False
            )
        )

    def _make_room(self) -> None:
        while self._pieces.nbytes + self.ids.nbytes > MEMO_BYTES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            num_retained = len(self.ids) * 3 // 4
            self._pieces, self.ids = (
                self._pieces[:num_retained],
                self.ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0


class Encoder:
    """Produce the same IDs as tokenizing each full text, without added special tokens, truncation or padding.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it. For these tokenizers, texts
    are split at those boundaries and the IDs of each distinct piece are cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._token_bytes = _token_bytes(json.loads(tokenizer_json), self.largest_id)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._splits_words = any(token.content.isalpha() for token in added_tokens)
        self._memo: _TokenCache | None = None

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._token_bytes is None:
            return pa.array(
                [self._ids([text]).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        indices, offsets = self._remember(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._memo.ids.take(indices)), b""
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens that :meth:`encode` produces for each text."""
        if self._token_bytes is None:
            return text_bytes(self.encode(texts)).sizes // ID_BYTES
        indices = self._remember(texts)
        return (
            indices.sums(
                pc.binary_length(self._memo.ids).take(indices.values).to_numpy()
            )
            // ID_BYTES
        )

    def _remember(self, texts: pa.Array) -> Runs:
        """Return the cache indices of each text's pieces. The cache is created lazily to keep it out of broadcasts."""
        self._memo = self._memo or _TokenCache()
        pieces = _pretokenize(texts)
        return Runs(
            self._memo.places(pieces.values, self._encode_pieces),
            pieces.offsets.to_numpy(),
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token IDs of all texts."""
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        is_word = pc.and_(
            pc.match_substring_regex(pieces.cast(pa.string()), _SINGLE_WORD_PATTERN),
            not self._splits_words,
        )
        word_idx = pc.indices_nonzero(is_word)
        other_idx = pc.indices_nonzero(pc.invert(is_word))
        ids = pa.concat_arrays(
            [
                self._encode_words(pieces.take(word_idx)),
                self._encode_joined(pieces.take(other_idx)),
            ]
        )
        return ids.take(pc.sort_indices(pa.concat_arrays([word_idx, other_idx])))

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Pass pieces that need no further splitting directly to the tokenizer's model, which is twice as fast."""
        data, offsets = text_bytes(words)
        byte_chars = _bytes_to_code_points()[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = [
            token.id
            for start, stop in pairwise(offsets.tolist())
            for token in tokenize(byte_chars[start:stop])
        ]
        return self._dealt(np.array(ids, "<u4"), offsets)

    def _encode_joined(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode pieces in batches, concatenating them only where tokens cannot merge across the boundary."""
        data, offsets = text_bytes(pieces)
        is_boundary = np.arange(len(offsets)) % _PIECES_PER_CALL == 0
        is_boundary[:-1] |= ~_is_whitespace_after_word(data, offsets[:-1])
        is_boundary[-1] = True
        return self._dealt(
            self._ids(
                as_binary(data, offsets[is_boundary]).cast(pa.string()).to_pylist()
            ),
            offsets,
        )

    def _dealt(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Split token IDs by piece, aligning cumulative token byte lengths with the piece ``offsets``."""
        return as_binary(
            ids,
            ID_BYTES
            * np.searchsorted(self._token_bytes[ids].cumsum(), offsets, side="right"),
        )


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an :class:`Encoder` so that executors do not need a copy of the tokenizer file.

    ``vocabulary`` is a local file path and defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return share(spark, Encoder(path.read_text(encoding="utf-8")))


def token_ids(encoder: Broadcast, text: Column | str = "text") -> Column:
    """Return the token IDs of each text. Null or empty text produces no tokens."""
    return apply_text_udf(
        lambda texts: encoder.value.encode(texts), "binary", text, ENCODE_BYTES
    )


def token_count(encoder: Broadcast, text: Column | str = "text") -> Column:
    """Return the number of tokens in each text."""
    return apply_text_udf(
        lambda texts: pa.array(encoder.value.count(texts)), "bigint", text, ENCODE_BYTES
    )


def _token_bytes(config: dict, max_id: int) -> np.ndarray | None:
    """Return each token's byte length, indexed by ID, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token.get(flag)
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            set(token["content"]) & set(WHITE_SPACE + _PUNCTUATION_BYTES.decode())
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max_id + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    for token in added_tokens:
        lengths[token["id"]] = len(token["content"].encode())
    return lengths


def _bytes_to_code_points() -> np.ndarray:
    """Map each byte to its byte-level code point: itself if in the alphabet, otherwise the next one from 256."""
    code_points = np.arange(256, dtype="<u2")
    is_remapped = ~np.isin(code_points, list(map(ord, ByteLevel.alphabet())))
    code_points[is_remapped] = 256 + np.arange(is_remapped.sum())
    return code_points


def _is_whitespace_after_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space or newline whose two preceding bytes rule out whitespace."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    is_whitespace_suffix[:, : ord(" ") + 1] = True
    for encoded in (space.encode() for space in WHITE_SPACE if not space.isascii()):
        is_whitespace_suffix[encoded[-2], encoded[-1]] = True
    prev_bytes = data.take(positions - 2, mode="clip"), data.take(
        positions - 1, mode="clip"
    )
    return (
        is_byte_in(data[positions], _WHITESPACE_BYTES)
        & ~is_whitespace_suffix[prev_bytes]
    )


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into pieces at each space or newline after non-whitespace, and each period or comma after a-z."""
    data, offsets = text_bytes(texts)
    is_boundary = np.append(
        is_byte_in(data, _WHITESPACE_BYTES + _PUNCTUATION_BYTES), False
    )
    positions = np.flatnonzero(is_boundary)
    prev_bytes = data[positions - 1]
    is_boundary[positions] = (prev_bytes >= ord("a")) & (
        prev_bytes <= ord("z")
    ) | _is_whitespace_after_word(data, positions)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32),
        as_binary(data, boundaries),
    )
