"""Word splitting, hashing and shingling for Arrow text batches, using flat NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from mealmill.llm.corpus import sanitize_text

SLICE_BYTES = 1 << 20

# 2**64 divided by the golden ratio, the standard multiplier for 64-bit hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 48


class Runs(NamedTuple):
    """A ragged array with one run of ``values`` per text. Run ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the run that contains each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The position of each value within its run."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> "Runs":
        indices = np.flatnonzero(mask)
        return Runs(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` within each run. ``terms`` must have one element per value."""
        totals = np.zeros(
            len(self.sizes), np.float64 if terms.dtype.kind == "f" else np.int64
        )
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            terms, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert runs of 64-bit values to ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return whether each row differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def group_into_runs(values: np.ndarray, *keys: np.ndarray) -> Runs:
    """Group consecutive values into runs, starting a new run whenever a key changes."""
    return Runs(values, np.append(np.flatnonzero(is_run_start(*keys)), len(values)))


def iter_slices(
    rows: pa.Array | pa.RecordBatch, sizes: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield row slices of about ``target_bytes`` to keep working memory independent of the batch size."""
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // target_bytes)
        )
        + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(rows)]):
        yield rows[start:stop]
        pa.default_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes`` without splitting individual texts."""
    return iter_slices(texts, pc.binary_length(texts), target_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it non-null texts in slices of about ``target_bytes``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, target_bytes)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def text_bytes(texts: pa.Array) -> Runs:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Runs(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_byte_in(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return whether each byte is in the small set ``byte_values``."""
    mask = np.zeros(len(data), bool)
    for byte in byte_values:
        mask |= data == byte
    return mask


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    stripped = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(stripped, ""), None, stripped))


def hash_strings(lists: pa.ListArray) -> Runs:
    """Return a 64-bit hash of each string in each list, hashing each distinct string only once."""
    dict_encoded = lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return Runs(
        hashes[dict_encoded.indices.to_numpy()],
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashing is vectorized over 8-byte blocks, except for long spans."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def mix_block(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        hashes ^= blocks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        for shift in 32, 29:
            hashes ^= hashes >> np.uint64(shift)
            hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        return hashes

    lengths = stops - starts
    hashes = mix_block(lengths.view(np.uint64) * _HASH_MULTIPLIER, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + offset, remaining
        )
        pending = pending.compress(remaining > 8)
    spans = (
        data[start:stop]
        for start, stop in zip(starts[pending].tolist(), stops[pending].tolist())
    )
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(pending)
    )
    return hashes


def hash_words(texts: pa.Array) -> Runs:
    """Return a 64-bit hash of each word in each text, after ASCII lowercasing.

    Much faster than :func:`hash_strings` because words are not copied out. The hash is non-standard; do not persist it.
    """
    data, offsets = text_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    is_whitespace = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    stops = boundaries[1::2] + 1
    return Runs(
        hash_spans(data, starts, stops),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine unsigned 64-bit columns into one hash per row. The result depends on column order."""
    result = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        result += column
        result *= _HASH_MULTIPLIER
        result ^= result >> np.uint64(32)
    return result


def hash_windows(words: Runs, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words starting at each word, truncated at the end of its text."""
    positions = np.arange(len(words.values)) + words.owners * (width - 1)
    length = len(words.values) + len(words.sizes) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[positions] = words.values
    return combine_hashes(*(padded[shift : shift + length] for shift in range(width)))[
        positions
    ]


def shingle_sets(texts: pa.Array, width: int) -> Runs:
    """Return the :func:`distinct_window_hashes` of each text's words, after ASCII lowercasing."""
    return distinct_window_hashes(
        hash_strings(split_words(pc.ascii_lower(texts))), width
    )


def distinct_window_hashes(words: Runs, width: int) -> Runs:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    """
    sizes = np.maximum(words.sizes - (width - 1), words.sizes > 0)
    runs = [
        run[:size]
        for run, size in zip(
            Runs(hash_windows(words, width), words.offsets).each(), sizes.tolist()
        )
    ]
    for run in runs:
        run.sort()
    shingles = Runs(np.concatenate([words.values[:0], *runs]), sizes_to_offsets(sizes))
    is_first_occurrence = is_run_start(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][sizes > 0]] = True
    return shingles.where(is_first_occurrence)


def is_repeated(hashes: np.ndarray) -> np.ndarray:
    """Return whether each hash occurs more than once."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def in_repeated_window(words: Runs, width: int) -> np.ndarray:
    """Return whether each word is in a window of ``width`` words that occurs more than once in its text."""
    is_full_window = words.positions <= np.repeat(words.sizes - width, words.sizes)
    is_start = is_full_window & is_repeated(
        combine_hashes(hash_windows(words, width), words.owners.view(np.uint64))
    )
    is_covered = is_start.copy()
    for shift in range(1, width):
        is_covered[shift:] |= is_start[:-shift]
    return is_covered
