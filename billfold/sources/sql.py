"""DuckDB queries for the typed feeds and the publisher-filtered reference lists."""

from billfold.functions.sql import (
    day,
    money,
    parse_number,
    matches_publisher,
    text_key,
    parse_timestamp,
    whole,
)

TYPED_JOB_FEED = f"""
SELECT * REPLACE (
    {whole("fiscal_year")} AS fiscal_year, {whole("period_no")} AS period_no,
    {whole("job_number")} AS job_number, {parse_number("inches")} AS inches,
    {day("first_issue_date")} AS first_issue_date, {money("revenue")} AS revenue)
FROM job_feed
"""

TYPED_ORDER_FEED = f"""
SELECT * REPLACE (
    {day("publication_date")} AS publication_date, {money("gross")} AS gross,
    {money("extra")} AS extra, {money("discount")} AS discount,
    {money("agency_comm")} AS agency_comm, {money("net")} AS net, {parse_number("pct_disc")} AS pct_disc)
FROM order_feed
"""

TYPED_INVOICE_FEED = f"""
SELECT * REPLACE (
    {parse_number("parent_acct_no")} AS parent_acct_no, {parse_number("child_acct_no")} AS child_acct_no,
    {day("entry_date")} AS entry_date, {day("issue_date")} AS issue_date,
    {day("invoice_date")} AS invoice_date, {parse_number("fiscal_period_no")} AS fiscal_period_no,
    {parse_number("fiscal_week_no")} AS fiscal_week_no, {money("revenue")} AS revenue)
FROM invoice_feed
"""


def rostered_agents_sql(publisher: str) -> str:
    """Build a query for the normalized agent names on a publisher's roster."""
    return f"""
    SELECT DISTINCT {text_key("agent_names")} AS agent FROM rep_roster
    WHERE {matches_publisher("systems", repr(publisher))} AND agent <> 'house, house'
    """


def strategic_accounts_sql(publisher: str) -> str:
    """Build a query for a publisher's strategic accounts with a valid parsed ``end_time``."""
    return f"""
    SELECT *, {parse_timestamp("strategic_end_date")} AS end_time FROM strategic_accounts
    WHERE {matches_publisher("company", repr(publisher))} AND end_time IS NOT NULL
    """


def order_list_sql(publisher: str, list_name: str) -> str:
    """Build a query for a publisher's order list rows, adding ``list_key`` and ``end_time``."""
    return f"""
    SELECT *, {text_key("order_number")} AS list_key, {parse_timestamp("end_date")} AS end_time
    FROM order_lists WHERE list_name = '{list_name}' AND {matches_publisher("company", repr(publisher))}
    """
