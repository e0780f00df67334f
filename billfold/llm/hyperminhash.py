"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

Each hash maps to one of 256 buckets. A bucket stores its minimum hash in a 16-bit floating-point
*register*: six bits for the leading-zero count and ten for the bits after the first set bit. This
is a quarter of the size of a standard MinHash value. Zero marks an empty bucket, and larger
register values correspond to smaller hashes.
"""

import numpy as np

from billfold.llm.batches import Ragged, mix64

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_VALUE_BITS = 52
_PROBE_SEED = 20170


def sketch(sets: Ragged) -> np.ndarray:
    """Compute the sketch of each set as one row of registers."""
    buckets = (sets.values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    values = sets.values << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    leading_zeros = _VALUE_BITS - bit_lengths
    mantissas = ((fractions * 2 - 1) * 2**MANTISSA_BITS).astype(np.int32)
    encoded = (leading_zeros + 1 << MANTISSA_BITS) + (2**MANTISSA_BITS - 1 - mantissas)
    registers = np.zeros(len(sets.lengths) * BUCKETS, np.uint16)
    np.maximum.at(
        registers, sets.owners() * BUCKETS + buckets, encoded.astype(np.uint16)
    )
    return registers.reshape(-1, BUCKETS)


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the widest LSH band that meets the false negative rate at ``similarity``, or 1."""
    for width in range(BUCKETS, 1, -1):
        if (1 - similarity**width) ** (BUCKETS // width) <= max_false_negative_rate:
            return width
    return 1


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers in each sketch. The sketched sets must be non-empty."""
    n_bands = BUCKETS // width
    dense = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + dense[:, :, offset])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe sequence.

    Without densification, all small sets would collide on their empty bands.
    """
    random_values = mix64(
        np.arange(BUCKETS**2, dtype=np.uint64) + np.uint64(_PROBE_SEED)
    )
    dense = registers.copy()
    rows, empty_buckets = np.nonzero(registers == 0)
    for probes in np.argsort(mix64(random_values).reshape(BUCKETS, BUCKETS), axis=0):
        fill_values = registers[rows, probes[empty_buckets]]
        dense[rows, empty_buckets] = fill_values
        rows = rows[fill_values == 0]
        empty_buckets = empty_buckets[fill_values == 0]
    return dense


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's estimated Jaccard similarity and the number of buckets used.

    Different hashes can produce the same register, so the expected number of collisions for the
    given set sizes is subtracted from the match count.
    """
    n_buckets = ((left | right) > 0).sum(axis=1)
    n_matches = ((left == right) & (left > 0)).sum(axis=1)
    left_probs, right_probs = map(
        _leading_zero_probabilities, (left_sizes, right_sizes)
    )
    same_zeros_prob = (left_probs * right_probs).sum(axis=1)
    expected_collisions = BUCKETS * same_zeros_prob / 2**MANTISSA_BITS
    return (n_matches - expected_collisions) / np.maximum(
        n_buckets - expected_collisions, 1
    ), n_buckets


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the distribution of leading-zero counts of a bucket's minimum hash, per set size."""
    thresholds = 0.5 ** np.arange(_VALUE_BITS + 1)
    survival_probs = np.exp(sizes[:, None] * np.log1p(-thresholds / BUCKETS))
    return np.diff(survival_probs, axis=1)
