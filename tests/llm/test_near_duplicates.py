"""Test HyperMinHash sketches and check near-duplicate clusters against an all-pairs comparison."""

import numpy as np
import pytest

from billfold.llm import hyperminhash, missing_links, near_duplicates
from billfold.llm.batches import Ragged
from billfold.llm.jaccard import JaccardSimilarity
from billfold.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    replace_random_words,
    prose,
    table,
    words,
)
from tests.support.frames import assert_rows

NUM_PAIRS = 400


def sketch_random_pairs(num_shared: int, num_unique: int) -> list[np.ndarray]:
    """Return the left and right sketches for ``NUM_PAIRS`` pairs of random sets."""
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (NUM_PAIRS, num_shared + 2 * num_unique), np.uint64
    )
    sizes = np.full(NUM_PAIRS, num_shared + num_unique)
    sides = (hashes[:, : num_shared + num_unique], hashes[:, num_unique:])
    return [
        hyperminhash.sketch(Ragged.of_lengths(side.ravel(), sizes)) for side in sides
    ]


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    bit_prefixes = ["00000011" + "001" + "0000000101", "00000011" + "01"]
    hashes = np.array(
        [int(prefix.ljust(64, "0"), 2) for prefix in bit_prefixes], np.uint64
    )
    (registers,) = hyperminhash.sketch(Ragged.of_lengths(hashes, [2]))
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(int(registers[3]), 1024) == (2 + 1, 1023 - 5)


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (4000, 500)])
def test_pairs_at_threshold_share_a_band_and_have_unbiased_estimates(shared, own):
    left, right = sketch_random_pairs(shared, own)
    width = hyperminhash.choose_band_width(0.8, 1e-5)
    sizes = np.full(NUM_PAIRS, shared + own)
    band_matches = hyperminhash.compute_band_keys(
        left, width
    ) == hyperminhash.compute_band_keys(right, width)
    assert band_matches.any(axis=1).all()
    estimates, _ = hyperminhash.estimate_similarity(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)


def test_random_collisions_are_corrected_and_small_disjoint_sets_share_no_band():
    left, right = sketch_random_pairs(0, 5000)
    estimates, _ = hyperminhash.estimate_similarity(
        left, right, *[np.full(NUM_PAIRS, 5000)] * 2
    )
    assert abs(estimates.mean()) < (left == right).mean() / 2
    left, right = (
        hyperminhash.compute_band_keys(side, 6) for side in sketch_random_pairs(0, 2)
    )
    assert not (left == right).any()


def test_clusters_match_brute_force_across_multiple_passes_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FIRST_BUDGET", 8)
    monkeypatch.setattr(missing_links, "_TILE_SIDE", 4)
    base = prose("base", 150)
    template = prose("template", 60)
    chain = words("chain", 400)
    texts = [
        None,
        "",
        " \n",
        " ",
        "One",
        "one ",
        "one two",
        "É",
        "é",
        "a\u00a0b",
        "a\tb",
        "a b",
    ]
    texts += [prose("edge", count) for count in (43, 53)] + [
        prose("miss", n) for n in (42, 52)
    ]
    texts += [replace_random_words(base, i, 1 + i % 6) for i in range(150)]
    texts += [f"{template} {prose(i, 4 + i % 20)}" for i in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [prose("long", 200_000) + suffix for suffix in ("", " more")]
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 4, "0.8")
    assert_rows(
        find_near_duplicates(documents(spark, texts), JaccardSimilarity(4)), expected
    )


def test_finds_duplicate_pairs_missed_by_initial_pivots(spark, no_broadcast):
    """Single-register bands put near duplicates and non-duplicates into the same few buckets."""
    common = prose("common", 40)
    texts = [f"{common} {prose(i // 2, 3)} {i}" for i in range(120)]
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 1, "0.95")
    assert sum(is_kept for *_, is_kept in expected) == 60
    similarity = JaccardSimilarity(shingle_words=1, threshold=0.95, miss_chance=0)
    assert_rows(find_near_duplicates(documents(spark, texts), similarity), expected)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text, other = prose(1, 200), prose(2, 200)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, replace_random_words(text, 0, 1)),
        (7, other),
        (None, "own"),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [*rows, (8, None), (9, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(5, text), (7, other), (None, "own"), (8, None), (9, None)]
    assert_rows(deduplicated, expected, "doc_id", "text")


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardSimilarity(threshold=0)
