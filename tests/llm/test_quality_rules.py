"""Test text metrics against brute force and check the cutoffs' false rejection rate bound."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from billfold.llm.quality_rules import (
    max_allowed_failures,
    apply_rules,
    calibrate_cutoffs,
    measure_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, documents, prose, table
from tests.support.frames import assert_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_and_base_rules_match_brute_force(spark):
    rng, window = random.Random(0), prose("window", 9)
    texts = [
        None,
        "",
        " \n \n",
        "a\r\na\na\n\x0b\n\x0b",
        "é\u00a0😀 #*$%&|<>!",
        "a " * 8,
        "a " * 9,
    ]
    texts += [prose(0, 19), prose(0, 20), f"{prose(1, 100_000)} {window}\n{window}"]
    texts += [f"{window} {prose(2, gap_words)} {window}" for gap_words in (41, 42)]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], [8, 2, 1], k=60)) for _ in range(60)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    expected = [(doc_id, *brute_force.measures(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected]
    metrics = measure_documents(table(spark, DOCUMENTS_SCHEMA, rows))
    assert_rows(metrics, expected, "doc_id", *METRIC_COLUMNS, "base_failed")


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials: int, risk: Fraction, delta: Fraction) -> int:
        terms = (
            math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            for k in range(trials)
        )
        return (
            next(k for k, cdf in enumerate(itertools.accumulate(terms)) if cdf > delta)
            - 1
        )

    cases = list(
        itertools.product([1, 58, 59, 300, 2000], ["0.01", "0.05"], ["0.05", "0.0001"])
    )
    expected = [
        (n, float(a), float(d), compute_exact_bound(n, Fraction(a), Fraction(d)))
        for n, a, d in cases
    ]
    df = table(
        spark, "n bigint, risk double, chance double", [*expected, (10**6, 0.01, 0.05)]
    )
    max_failures = max_allowed_failures(df.n, df.risk, df.chance)
    actual = sorted(df.select("n", "risk", "chance", max_failures).collect())
    assert list(map(tuple, actual[:-1])) == sorted(expected)
    assert actual[-1][3] == pytest.approx(10_000 - 1.645 * math.sqrt(9900), abs=2)


def test_held_out_false_rejection_rate_is_bounded_per_stratum(spark):
    """Bad texts have more symbols, but the classes overlap and the baseline varies by stratum."""
    rng, rows, quality = random.Random(0), [], {}
    for stratum, count, baseline in [
        ("plain", 3000, 0),
        (None, 3000, 60),
        ("thin", 60, 0),
    ]:
        for _ in range(count):
            is_good = quality[len(rows)] = int(rng.random() < 0.5)
            num_symbols = (
                baseline + rng.randrange(30) + (0 if is_good else rng.randrange(10, 30))
            )
            rows.append((len(rows), f"{prose(0, 25)}{'#' * num_symbols}", stratum))
    labels = [
        (doc_id, is_good) for doc_id, is_good in quality.items() if doc_id % 2
    ] + [(0, None), (None, 1)]
    metrics = measure_documents(table(spark, DOCUMENTS_SCHEMA, rows))
    cutoffs = calibrate_cutoffs(metrics, table(spark, LABELS_SCHEMA, labels), risk=0.1)
    assert all(
        row.rejects <= row.allows and row.stratum != "thin" for row in cutoffs.collect()
    )

    held_out = apply_rules(metrics, cutoffs).filter(F.col("doc_id") % 2 == 0).collect()
    for stratum, is_good in itertools.product(["plain", None, "thin"], [0, 1]):
        rejected = [
            not r.kept
            for r in held_out
            if r.stratum == stratum and quality[r.doc_id] == is_good
        ]
        rate = sum(rejected) / len(rejected)
        assert (
            rate == 0 if stratum == "thin" else rate <= 0.1 if is_good else rate > 0.5
        )


def test_only_base_rules_apply_without_documents_or_labels(spark):
    for texts in ([], [prose(0, 30), "short"]):
        metrics = measure_documents(documents(spark, texts))
        result = apply_rules(
            metrics, calibrate_cutoffs(metrics, table(spark, LABELS_SCHEMA, []))
        )
        assert_rows(result, [(0, True), (1, False)][: len(texts)], "doc_id", "kept")
    with pytest.raises(ValueError, match="risk"):
        calibrate_cutoffs(metrics, table(spark, LABELS_SCHEMA, []), risk=0)
