"""Brute-force reference implementations of the operators in plain Python."""

import itertools
import re
from collections import Counter
from fractions import Fraction


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def consecutive_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    starts = sorted(i for i in positions if i - 1 not in positions)
    ends = sorted(i + 1 for i in positions if i + 1 not in positions)
    return list(zip(starts, ends))


def repeated_passages(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]

    def get_windows(data: bytes) -> list[bytes]:
        return [data[i : i + length] for i in range(len(data) - length + 1)]

    counts = Counter(window for data in encoded for window in get_windows(data))
    results = []
    for data in encoded:
        starts = {i for i, window in enumerate(get_windows(data)) if counts[window] > 1}
        removed = {
            i
            for start, end in consecutive_ranges(starts)
            for i in range(start, end + length - 1)
        }
        results.append(
            (
                consecutive_ranges(removed),
                bytes(b for i, b in enumerate(data) if i not in removed),
            )
        )
    return results


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[i : i + width]) for i in starts}


def near_duplicates(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in cluster, is representative) for each document."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    min_jaccard = Fraction(threshold)
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_jaccard * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(clusters[i]), i == min(clusters[i])) for i in shingles
    ]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contamination(
    text: str | None, items: list[tuple], size: int, containment: str
) -> tuple:
    """Return a text's word count, contaminated spans and matching benchmark item IDs."""
    words = plain_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item = plain_words(item_text)
        length = min(size, len(item))
        width = min(3, length)
        offsets = range(length - width + 1)
        min_matches = Fraction(containment) * len(offsets)
        starts = itertools.product(
            range(len(item) - length + 1), range(len(words) - length + 1)
        )
        for i, j in starts if item else []:
            item_span, text_span = item[i : i + length], words[j : j + length]
            if (
                sum(
                    item_span[k : k + width] == text_span[k : k + width]
                    for k in offsets
                )
                >= min_matches
            ):
                hits.update(range(j, j + length))
                item_ids.add(item_id)
    return (
        len(words),
        consecutive_ranges(hits),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def measures(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def phrase_count(text: bytes, sample: bytes) -> int:
    """Count the phrases in a greedy parse into substrings of ``sample`` and unmatched bytes."""
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def deficit_round_robin(
    quanta: list[Fraction], totals: list[int]
) -> list[tuple[int, int]]:
    """Simulate deficit round robin and return the (queue, token index) at each output position."""
    deficits = [0] * len(totals)
    sent = [0] * len(totals)
    output = []
    while sent != totals:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1 and sent[queue] < totals[queue]:
                output.append((queue, sent[queue]))
                deficits[queue] -= 1
                sent[queue] += 1
    return output
