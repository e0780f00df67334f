"""Tests for the rules that assign sales reps, flags, categories and dates from lookup tables."""

from datetime import date, datetime

import pytest

from billfold.errors import MissingColumnsError
from billfold.functions import order_key
from billfold.operators import programmes
from billfold.operators.columns import create_literal_table
from billfold.operators.lists import filter_valid_dates
from billfold.operators.revenue_dates import (
    date_by_calendar,
    assign_month_start,
    get_publisher_calendar,
)
from tests.support.frames import assert_rows

MATCH_KEYS = [
    programmes.MatchKey("account", "account", "account_number"),
    programmes.MatchKey("name", "name", "complete_name"),
]
LIVE, EXPIRED = "2030-01-01", "2020-01-01"


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that takes column names and rows and adds ``seq`` in row order."""

    def build(column_names: str, *rows: tuple):
        return create_literal_table(
            spark, seq=range(len(rows)), **dict(zip(column_names.split(), zip(*rows)))
        )

    return build


def collect_ordered(df, *columns):
    return [tuple(row) for row in df.orderBy("seq").select(*columns).collect()]


def test_strategic_accounts_use_first_end_date_and_last_owner(table):
    lookup = table(
        "account_number complete_name strategic_end_date salesperson",
        ("1", None, "junk", "o"),
        ("1.0", None, LIVE, "p"),
        ("1", None, EXPIRED, "q"),
        ("2", None, EXPIRED, "r"),
        ("3", None, LIVE, None),
        (None, "Oak", LIVE, "s"),
    )
    cases = {
        ("1", None, "2025-01-01"): (1, "account", "q"),
        ("1", None, "12/31/2029 23:59"): (1, "account", "q"),
        ("1", None, LIVE): (0, "account", "own"),
        ("1", None, None): (0, "account", "own"),
        ("2", "Oak", "2025-01-01"): (0, "account", "own"),
        ("3", "Oak", "2025-01-01"): (1, "account", "s"),
        ("3", "Elm", "2025-01-01"): (1, "account", "own"),
        ("01", " OAK", "2025-01-01"): (1, "name", "s"),
        (None, None, "2025-01-01"): (0, None, "own"),
    }
    df = table("account name day rep", *[(*case, "own") for case in cases])
    accounts = filter_valid_dates(lookup, "strategic_end_date")
    flagged = programmes.flag_strategic(df, accounts, MATCH_KEYS, "day", "flag")
    attributed = programmes.assign_account_owners(flagged, "flag", "rep")
    assert collect_ordered(attributed, "flag", "matched_by", "rep") == list(
        cases.values()
    )


def test_account_matching_validates_arguments_before_reading_data(table):
    df = table("account name", ("1", "a"))
    accounts = table("account_number", ("1",))
    with pytest.raises(ValueError, match="at least one"):
        programmes.match_accounts(df, accounts, [])
    with pytest.raises(MissingColumnsError, match="strategic_end_date, complete_name"):
        programmes.match_accounts(df, accounts, MATCH_KEYS)


def test_clears_flag_only_when_column_contains_substring(table):
    df = table("flag kind", (1, "ILLEGALS"), (1, "Display"), (1, None))
    result = programmes.clear_flag_if_contains(df, "flag", "kind", "legal")
    assert collect_ordered(result, "flag") == [(0,), (1,), (1,)]


def test_listed_order_overrides_owner_only_for_newly_flagged_rows(table):
    flags = [("a", 1), ("a", 0), (" A", None), ("b", 0), ("c", None), (None, 0)]
    df = table("order flag rep", *[(*row, "own") for row in flags])
    lookup = table(
        "order_number salesperson",
        ("a", "p"),
        ("a", "q"),
        ("b", "r"),
        ("b", None),
        (None, "s"),
    )
    flagged = programmes.flag_listed_orders(df, lookup, "order", "flag", "rep")
    expected = [(1, "own"), (1, "q"), (1, "q"), (1, "own"), (None, "own"), (0, "own")]
    assert collect_ordered(flagged, "flag", "rep") == expected


@pytest.mark.parametrize(
    ("listed_as", "options", "flag"),
    [
        (" 123 ", {}, 1),
        (123.0, {}, 1),
        ("123.0", {}, 0),
        ("0123", {"normalise": order_key}, 1),
    ],
)
def test_welcome_back_orders_match_on_normalised_join_key(
    table, listed_as, options, flag
):
    df = table("order day", (123, date(2025, 1, 1)))
    terms = table("order_number end_date", (listed_as, datetime(2025, 1, 1, 0, 1)))
    flagged = programmes.flag_welcome_back(df, terms, "order", "day", "flag", **options)
    assert_rows(flagged, [(flag,)], "flag")


def test_first_welcome_back_term_takes_precedence_even_if_expired(table):
    terms = filter_valid_dates(
        table("order_number end_date", ("1", EXPIRED), ("1", LIVE)), "end_date"
    )
    df = table("order day", ("1", "2025-01-01"))
    assert_rows(
        programmes.flag_welcome_back(df, terms, "order", "day", "flag"), [(0,)], "flag"
    )


def test_revenue_date_uses_last_valid_calendar_row_per_period(table):
    entries = [
        ("3.0", "2019-03-01"),
        ("3", "2019-03-04"),
        ("3", "moved"),
        ("04", "2019-04-01"),
    ]
    calendar = table("period day", *entries).toDF("seq", " Period # ", "Start (ELM)")
    df = table("period", (3,), (4,), (None,))
    as_of = date(2025, 10, 15)
    result = date_by_calendar(
        df, get_publisher_calendar(calendar, "Elm"), "period", as_of
    )
    assert collect_ordered(result, "revenue_date") == [("3/4/25",), (None,), (None,)]
    assert (
        collect_ordered(assign_month_start(df, as_of), "revenue_date")
        == [("10/1/25",)] * 3
    )
