"""Jaccard similarity criterion for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column

from billfold.llm.batches import Ragged, to_byte_arrays, shingles, split_words


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over word shingles, with an inclusive near-duplicate ``threshold``.

    Text is split on ASCII whitespace, with only A-Z lowercased. Its shingle set holds the distinct
    sequences of ``shingle_words`` words, or the whole text if it is shorter. LSH bands are sized so
    that the false negative rate for pairs exactly at the threshold is at most about ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingle_words must be positive, and threshold in (0, 1]")

    def reached(
        self, intersection_size: int | Column, union_size: int | Column
    ) -> bool | Column:
        """Check whether the similarity meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted 64-bit hashes."""
        return shingles(
            split_words(to_byte_arrays(texts)).hashes, self.shingle_words
        ).distinct()

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )
