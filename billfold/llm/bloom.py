"""A size-bounded Bloom filter, built with Spark and probed with NumPy inside tasks."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 2**22
# A hash's low bits select a 64-bit word; its 6-bit fields at these offsets select four bits in it.
_BIT_FIELDS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A Bloom filter capped at 32 MB. Exceeding its capacity raises the false positive rate."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes."""
        num_words = min(1 << df.count().bit_length(), _MAX_WORDS)
        mask = " | ".join(
            f"shiftleft(1L, int(hash >> {offset} & 63))" for offset in _BIT_FIELDS
        )
        nonzero_words = (
            df.select(F.col(column).alias("hash"))
            .groupBy(F.col("hash").bitwiseAND(num_words - 1).alias("word"))
            .agg(F.bit_or(F.expr(mask)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of signed hashes that may be members, with no false negatives."""
        words = self.words[hashes & (len(self.words) - 1)]
        indices = np.arange(len(hashes))
        for offset in _BIT_FIELDS:
            matches = np.flatnonzero(words >> (hashes >> offset & 63) & 1)
            indices = indices[matches]
            words = words[matches]
            hashes = hashes[matches]
        return indices
