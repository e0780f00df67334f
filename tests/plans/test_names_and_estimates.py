"""Compare fuzzy name matching with brute force, and sketch estimates with exact counts."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from billfold.functions.sql import blank, id_key, text_key, total
from billfold.plans import estimates
from billfold.plans.reports.sql import JOB_MATCHES, MARKET_LINES, REVENUE_BY_ORDER
from billfold.publishers import PUBLISHERS
from tests.support.brute_force import close_pairs
from tests.support.frames import query
from tests.support.messy import make_messy_folder
from tests.support.tables import account, make_job_line


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    """Build messy tables with enough distinct values to force the sketches to approximate."""
    rng = random.Random(1)
    ids = [rng.choice([1, 2, *rng.sample(range(10**5), 60)]) for _ in range(20_000)]
    return make_messy_folder(tmp_path_factory.mktemp("varied")).add(
        job_feed=[
            make_job_line(n, 1, child_acct_no=str(n), fiscal_year=rng.choice("45"))
            for n in ids
        ],
        order_feed=[{"order_no": n, "net": round(rng.gauss(50, 90), 4)} for n in ids],
        line_feed=[{"order_urn": str(n), "po_number": str(n % 900)} for n in ids],
    )


def find_fuzzy_matches(
    input_dir, name_expr: str, condition: str, reference_sql: str
) -> list[tuple]:
    totals_sql = f"""SELECT {name_expr}, count(*), {total("sum_of_revenue")} FROM ({JOB_MATCHES})
               WHERE {condition} GROUP BY 1"""
    totals = {key: metrics for key, *metrics in query(input_dir, totals_sql) if key}
    candidates = defaultdict(list)
    for key, match, distance in close_pairs(
        totals, [k for (k,) in query(input_dir, reference_sql) if k]
    ):
        candidates[key].append((distance, match))
    assert candidates
    return [
        (key, *min(matches)[::-1], len(matches), *totals[key])
        for key, matches in candidates.items()
    ]


def test_active_accounts_are_estimated_from_compact_sketches(spark, varied, output):
    exact = query(
        varied,
        f"""SELECT ['year', 'market', NULL, 'all'][grouping(market, fiscal_year) + 1], market,
                   fiscal_year, count(*), count(DISTINCT account)
            FROM (SELECT *, {id_key("child_acct_no")} AS account FROM ({MARKET_LINES}))
            WHERE fiscal_year IS NOT NULL AND account IS NOT NULL
            GROUP BY ROLLUP (market, fiscal_year)""",
    )
    estimated = {
        row[:4]: row[4]
        for row in estimates.approx_active_accounts(spark, varied, output).collect()
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )
    assert all(
        len(row.sketch) < 10_000
        for row in spark.read.parquet(f"{output}/summaries").collect()
    )


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, varied):
    statement = f"SELECT {text_key('media')}, list_sort(list(sum_of_net)) FROM ({REVENUE_BY_ORDER})"
    values_by_medium = dict(query(varied, f"{statement} GROUP BY 1"))
    for row in estimates.approx_order_value_quantiles(spark, varied).collect():
        values = values_by_medium.pop(row.medium)
        assert row[1:4] == (len(values), values[0], values[-1])
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), row[4:], strict=True
        ):
            indices = range(
                bisect.bisect_left(values, estimate),
                bisect.bisect_right(values, estimate),
            )
            rank_error = min(
                abs(index + 1 - quantile * len(values)) for index in indices
            )
            assert rank_error <= 0.005 * len(values) + 1
    assert not values_by_medium


def test_dominant_keys_include_heavy_hitters_and_exclude_rare_keys(spark, varied):
    estimated = {
        row[:3]: row[3:]
        for row in estimates.approx_dominant_keys(spark, varied).collect()
    }
    for publisher in PUBLISHERS.values():
        for column in (publisher.order, publisher.advertiser):
            keys = query(
                varied,
                f"SELECT {id_key(f'{column}::VARCHAR')} FROM {publisher.feed.name}",
            )
            for key, count in Counter(key for (key,) in keys if key).items():
                estimate = estimated.pop((publisher.feed.name, column, key), None)
                if estimate is None:
                    assert count < 0.01 * len(keys)
                else:
                    assert count >= 0.005 * len(keys)
                    assert estimate == (
                        len(keys),
                        pytest.approx(count, abs=0.005 * len(keys)),
                    )
    assert not estimated


def test_column_cardinality_estimates_are_accurate_and_within_bounds(spark, varied):
    exact = query(
        varied,
        f"""SELECT export_date, name, count(*) FILTER (NOT {blank("cell")}),
                   count(DISTINCT cell) FILTER (NOT {blank("cell")})
            FROM line_feed
            UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (seq, export_date))))
            GROUP BY 1, 2""",
    )
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_column_cardinality(spark, varied).collect()
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )
    assert all(
        min(non_blank_count, 1) <= count <= non_blank_count
        for (_, _, non_blank_count), count in estimated.items()
    )
