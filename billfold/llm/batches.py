"""Vectorized text processing on flat NumPy arrays, avoiding Python loops over bytes or words.

Each task processes one chunk of texts at a time, so memory usage scales with the chunk size (or
the longest text, if larger) rather than the partition size.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20
WHITESPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A flattened ragged array. Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by sequence, given one weight per value."""
        totals = np.zeros(len(self.bounds) - 1, np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return totals

    def distinct(self) -> "Ragged":
        """Return the distinct values of each sequence in ascending order."""
        values = self.values.copy()
        for start, end in zip(self.bounds.tolist(), self.bounds[1:].tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return Ragged.of_lengths(values[is_first], self.totals(is_first))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per sequence."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Tokenized texts: a flat array of all words, and their hashes grouped by text."""

    spellings: pa.Array
    hashes: Ragged


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each covering about ``size`` bytes of text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``size`` bytes in ``column``."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], size):
            yield batch[row_slice]


def to_byte_arrays(texts: pa.Array) -> Ragged:
    """Convert string or binary values to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD_MULTIPLIER
    return mixed


def split_words(texts: Ragged, separators: bytes = WHITESPACE) -> Words:
    """Tokenize texts on ``separators``, lowercase ASCII letters and hash each word."""
    content = texts.values.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    word_bytes = np.frombuffer(
        content.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    words = Ragged.of_lengths(word_bytes, lengths).to_binary()
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes_by_text = Ragged(
        hashes[encoded.indices.to_numpy()], np.searchsorted(starts, texts.bounds)
    )
    return Words(words, hashes_by_text)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` consecutive words, in text order.

    A shorter text produces a single shingle of all its words. A text without words produces none.
    """
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    short_indices = np.flatnonzero((lengths > 0) & (lengths < width))
    hashes = np.zeros(len(words.values), np.uint64)
    for step in range(min(width, len(hashes))):
        completed_offsets = words.bounds[short_indices[lengths[short_indices] <= step]]
        completed_hashes = hashes[completed_offsets]
        hashes[: len(hashes) - step] += words.values[step:]
        hashes = mix64(hashes)
        hashes[completed_offsets] = completed_hashes
    return Ragged.of_lengths(hashes[ranges(words.bounds[:-1], counts)], counts)
