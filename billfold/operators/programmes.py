"""Matching and flagging rules for the strategic-account and welcome-back programmes.

A programme's term has an exclusive end time and no start time. Lists are deduplicated by key
before dates are compared, so these are plain equi-joins. As a result, an expired first entry
takes precedence over a later renewal.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import SEQ, as_flag, col, id_key, mentions, text_key
from billfold.operators.coercion import ColumnType, read_as
from billfold.operators.columns import require_columns
from billfold.operators.joins import join_lookup_by_key
from billfold.operators.lists import (
    KeyFunction,
    first_entry_value,
    normalised_key,
    last_entry_value,
    build_lookup,
)


class MatchKey(NamedTuple):
    """A join key that matches a row's ``column`` against the account list's ``list_column``."""

    label: str
    column: str
    list_column: str


def account_term_aggregates(accounts: DataFrame) -> dict[str, Column]:
    """Return aggregates that take each key's first entry's end time and last entry's owner."""
    has_owners = "salesperson" in accounts.columns
    return {
        "strategic_end": first_entry_value("strategic_end_date"),
        "strategic_owner": (
            last_entry_value("salesperson")
            if has_owners
            else F.lit(None).cast("string")
        ),
    }


def match_accounts(
    df: DataFrame,
    accounts: DataFrame,
    keys: Sequence[MatchKey],
    normalise: KeyFunction = id_key,
) -> DataFrame:
    """Match each row against strategic account entries with valid dates, trying ``keys`` in order.

    The first matching key sets ``matched_by`` and ``strategic_end``, even if that term has
    expired. ``strategic_owner`` is the first non-null owner in key order.
    """
    if not keys:
        raise ValueError("at least one match key is needed")
    require_columns(df, [key.column for key in keys])
    list_columns = [SEQ, "strategic_end_date", *[key.list_column for key in keys]]
    require_columns(accounts, list_columns, "the strategic account list")

    terms = account_term_aggregates(accounts)
    candidates = {"matched_by": [], **{name: [] for name in terms}}
    for priority, key in enumerate(keys):
        aggregates = {}
        for name, value in {"matched_by": F.lit(key.label), **terms}.items():
            aggregates[f"_{name}_{priority}"] = value
            candidates[name].append(f"_{name}_{priority}")
        lookup = build_lookup(accounts, key.list_column, normalise, **aggregates)
        df = join_lookup_by_key(df, normalised_key(df, key.column, normalise), lookup)
    coalesced = {
        name: F.coalesce(*map(col, columns)) for name, columns in candidates.items()
    }
    return df.withColumns(coalesced).drop(
        *[c for columns in candidates.values() for c in columns]
    )


def flag_strategic(
    df: DataFrame,
    accounts: DataFrame,
    keys: Sequence[MatchKey],
    date: str,
    flag_column: str,
) -> DataFrame:
    """Apply ``match_accounts`` and set ``flag_column`` to 1 if ``date`` is in the term, else 0."""
    in_term = read_as(df, date, ColumnType.TIME) < col("strategic_end")
    return match_accounts(df, accounts, keys).withColumn(flag_column, as_flag(in_term))


def assign_account_owners(
    df: DataFrame, flag_column: str, rep_column: str
) -> DataFrame:
    """Set ``rep_column`` to the account owner, if any, on rows flagged by ``flag_strategic``."""
    require_columns(df, [flag_column, rep_column, "strategic_owner"])
    owner = F.when(col(flag_column) == 1, col("strategic_owner"))
    return df.withColumn(rep_column, F.coalesce(owner, col(rep_column)))


def clear_flag_if_contains(
    df: DataFrame, flag_column: str, column: str, substring: str
) -> DataFrame:
    """Reset ``flag_column`` to 0 where ``column`` contains ``substring`` (case-insensitive)."""
    require_columns(df, [flag_column, column])
    return df.withColumn(
        flag_column, F.when(mentions(column, substring), 0).otherwise(col(flag_column))
    )


def flag_listed_orders(
    df: DataFrame,
    listed_orders: DataFrame,
    order: str,
    flag_column: str,
    rep_column: str | None = None,
    normalise: KeyFunction = text_key,
) -> DataFrame:
    """Set ``flag_column`` to 1 for listed orders regardless of date. ``forced`` marks changed rows.

    If ``rep_column`` is given, changed rows are reassigned to the owner in their order's last
    entry, unless that owner is null. Rows that were already flagged keep their rep.
    """
    require_columns(df, [order, flag_column, *([rep_column] if rep_column else [])])
    require_columns(
        listed_orders,
        ["order_number", *([SEQ, "salesperson"] if rep_column else [])],
        "the strategic order list",
    )
    owner_aggregates = {"_owner": last_entry_value("salesperson")} if rep_column else {}
    order_lookup = build_lookup(
        listed_orders,
        "order_number",
        normalise,
        _listed=F.lit(True),
        **owner_aggregates,
    )

    is_forced = col("_listed").isNotNull() & ~col(flag_column).eqNullSafe(1)
    updates = {
        "forced": is_forced,
        flag_column: F.when(is_forced, 1).otherwise(col(flag_column)),
    }
    if rep_column:
        updates[rep_column] = F.coalesce(
            F.when(is_forced, col("_owner")), col(rep_column)
        )
    joined_df = join_lookup_by_key(
        df, normalised_key(df, order, normalise), order_lookup
    )
    return joined_df.withColumns(updates).drop("_listed", "_owner")


def flag_welcome_back(
    df: DataFrame,
    terms: DataFrame,
    order: str,
    date: str,
    flag_column: str,
    normalise: KeyFunction = text_key,
) -> DataFrame:
    """Set ``flag_column`` to 1 if ``date`` is in the order's welcome-back term, else 0.

    Uses the order's first term with a valid date and adds its end time as ``welcome_back_end``.
    """
    require_columns(df, [order, date])
    require_columns(terms, [SEQ, "order_number", "end_date"], "the welcome-back list")
    term_lookup = build_lookup(
        terms, "order_number", normalise, welcome_back_end=first_entry_value("end_date")
    )
    in_term = read_as(df, date, ColumnType.TIME) < col("welcome_back_end")
    return join_lookup_by_key(
        df, normalised_key(df, order, normalise), term_lookup
    ).withColumn(flag_column, as_flag(in_term))
