"""Executor-side steps of duplicate passage detection.

A *window* is a substring of the minimum passage length. Its *anchor* (minimizer) is its substring
with the lowest hash, so identical windows have the same anchor at the same offset. A *segment* is
the text covered by a run of consecutive windows that share an anchor. It is described by ``start``
(offset of its first window), ``windows`` (window count) and ``lead`` (bytes before the anchor).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from billfold.llm.batches import (
    Ragged,
    to_byte_arrays,
    chunks,
    mix64,
    ranges,
    run_start_mask,
)
from billfold.llm.suffix_array import common_prefix_lengths, suffix_array

_CUT_BYTES = 2**16
_SHARD_BYTES = 2**20
_POSITION_BITS = np.uint64(2**20 - 1)


def anchor_length(window: int) -> int:
    """Return the largest power of two not exceeding a quarter of the window size, at least 1."""
    return 1 << max(window // 4, 1).bit_length() - 1


def split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split documents (``key``, ``text``) into segments, replacing the text with a ``digest``."""
    for chunk in chunks(batches):
        texts = to_byte_arrays(chunk["text"])
        window_counts = np.maximum(texts.lengths - window + 1, 0)
        if not window_counts.any():
            continue
        run_starts, anchors, anchor_positions = _find_anchor_runs(texts.values, window)
        starts = np.union1d(run_starts, texts.bounds[:-1][window_counts > 0])
        doc_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
        next_starts = np.append(starts[1:], len(texts.values))
        ends = np.minimum(next_starts, (texts.bounds[:-1] + window_counts)[doc_indices])
        in_bounds = starts < ends
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        doc_indices = doc_indices[in_bounds]
        run_indices = np.searchsorted(run_starts, starts, side="right") - 1

        content = memoryview(texts.values)
        byte_ranges = zip(starts.tolist(), (ends + window - 1).tolist())
        digests = [
            xxhash.xxh3_128_digest(content[start:end]) for start, end in byte_ranges
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices),
                "start": (starts - texts.bounds[doc_indices]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "lead": (anchor_positions[run_indices] - starts).astype(np.int32),
                "anchor": anchors[run_indices].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def merge_periods(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse each run of identical segments, as produced by periodic text, into two rows.

    The first row is unchanged and represents the run. The second covers the windows of all the
    remaining segments, and its digest identifies it as a duplicate.
    """
    starts = segments["start"].to_numpy()
    window_counts = segments["windows"].to_numpy()
    is_run_start = run_start_mask(segments["digest"].to_numpy(zero_copy_only=False)) | (
        starts == 0
    )
    indices = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    totals = pa.array(np.add.reduceat(window_counts, indices), pa.int32())
    return segments.take(indices).set_column(
        segments.column_names.index("windows"), "windows", totals
    )


def _find_anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the start, anchor hash and anchor position of each run of same-anchor windows."""
    length, runs = anchor_length(window), []
    for offset in range(0, len(data) - window + 1, _CUT_BYTES):
        hashes = _hash_substrings(
            data[offset : offset + _CUT_BYTES + window - 1], length
        )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        min_hashes = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        span, num_candidates = 1, window - length + 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        positions = (min_hashes[run_starts] & _POSITION_BITS).astype(np.int64)
        runs.append((run_starts + offset, hashes[positions], positions + offset))
    run_starts, anchors, positions = map(np.concatenate, zip(*runs))
    is_new_anchor = run_start_mask(positions)
    return run_starts[is_new_anchor], anchors[is_new_anchor], positions[is_new_anchor]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position. ``length`` must be a power of two."""
    span = min(length, 8)
    strided_view = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = mix64(strided_view.astype(np.uint64))
    while span < length:
        hashes = mix64(hashes[:-span]) + hashes[span:]
        span = span * 2
    return hashes


def match_segments(
    batches: Iterator[pa.RecordBatch], window: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of repeated windows, given distinct segments sorted by anchor."""
    for shard in _iter_shards(batches):
        segments = to_byte_arrays(shard["content"])
        text, offsets = _align_segments(segments, shard["lead"].to_numpy(), stride)
        is_window = np.zeros(len(text), bool)
        is_window[ranges(offsets, segments.lengths - window + 1)] = True

        is_repeated = _find_repeated_windows(text, is_window, window, stride)
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, starts, side="right") - 1
        offset_deltas = (shard["start"].to_numpy() - offsets)[segment_indices]
        yield pa.record_batch(
            {
                "key": shard["key"].take(segment_indices),
                "start": (starts + offset_deltas).astype(np.int32),
                "end": (ends + window - 1 + offset_deltas).astype(np.int32),
            }
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``_SHARD_BYTES``, keeping segments with the same anchor together."""
    pending = []
    for chunk in chunks(batches, "content", _SHARD_BYTES):
        rows = pa.concat_batches([*pending, chunk])
        last_anchor_start = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))[
            -1
        ]
        if last_anchor_start:
            yield rows[:last_anchor_start]
        pending = [rows[last_anchor_start:]]
    yield from pending


def _align_segments(
    segments: Ragged, anchor_offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated segments, padded to block-align each anchor, and their offsets."""
    padding = -anchor_offsets % stride
    padded_lengths = (padding + segments.lengths) // stride * stride + stride
    offsets = np.cumsum(padded_lengths) - padded_lengths + padding
    text = np.zeros(padded_lengths.sum(), np.uint8)
    text[ranges(offsets, segments.lengths)] = segments.values
    return text, offsets


def _find_repeated_windows(
    text: np.ndarray, is_window: np.ndarray, window: int, stride: int
) -> np.ndarray:
    """Return a mask of the windows that occur more than once among those in ``is_window``.

    Identical windows have the same alignment to the ``stride``-byte blocks, so only block-aligned
    suffixes are sorted, treating each block as one symbol. Windows whose full blocks match are then
    adjacent in the suffix array, and are compared on their remaining leading and trailing bytes.
    """
    symbols = _factorize_rows(text.reshape(-1, stride)).tolist()
    order = suffix_array(symbols)
    core_blocks = (window + 1) // stride - 1
    group_ids = np.cumsum(
        np.array(common_prefix_lengths(symbols, order)) < core_blocks, dtype=np.int32
    )
    is_shared = np.bincount(group_ids)[group_ids] > 1
    core_starts = np.array(order)[is_shared] * stride
    group_ids = group_ids[is_shared]

    remainder = window - core_blocks * stride
    before = text.take(core_starts[:, None] + np.arange(-stride, 0), mode="clip")
    after = text.take(
        core_starts[:, None] + core_blocks * stride + np.arange(remainder), mode="clip"
    )
    keys = np.hstack([before, group_ids[:, None].view(np.uint8), after])
    is_repeated = np.zeros(len(text), bool)
    for shift in range(stride):
        candidates = np.flatnonzero(is_window[core_starts - shift])
        codes = _factorize_rows(
            keys[candidates, stride - shift : keys.shape[1] - shift]
        )
        is_repeated[core_starts[candidates] - shift] = np.bincount(codes)[codes] > 1
    return is_repeated


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows of bytes, assigning one integer code to each distinct row."""
    binary_type = pa.binary(rows.shape[1])
    data = pa.py_buffer(rows.tobytes())
    encoded = pa.Array.from_buffers(
        binary_type, len(rows), [None, data]
    ).dictionary_encode()
    return encoded.indices.to_numpy()
