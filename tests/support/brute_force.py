"""Brute-force reference implementations of the string similarity metrics and ROC AUC."""

import bisect
import itertools
from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def close_pairs(
    names: Iterable[str], reference_names: Iterable[str]
) -> list[tuple[str, str, int]]:
    """Return all pairs within an edit distance of 2, along with their distance.

    The prefilter is safe because each edit adds at most one character and removes at most one.
    """
    pairs = itertools.product(set(names), set(reference_names))
    candidates = [
        (a, b)
        for a, b in pairs
        if abs(len(a) - len(b)) <= 2 and len(set(a) ^ set(b)) <= 4
    ]
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    ]


def similar_pairs(
    names: Iterable[str], threshold: float
) -> dict[tuple[str, str], float]:
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) > 2
    }
    pairs = itertools.combinations(sorted(trigrams), 2)
    jaccard_scores = (
        ((a, b), len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {pair: score for pair, score in jaccard_scores if score >= threshold}


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    """Return ROC AUC: the fraction of pairs where the positive scores higher, counting ties as 0.5."""
    sorted_negatives = sorted(negatives)
    doubled_wins = sum(
        bisect.bisect_left(sorted_negatives, s)
        + bisect.bisect_right(sorted_negatives, s)
        for s in positives
    )
    return doubled_wins / (2 * len(positives) * len(negatives))
