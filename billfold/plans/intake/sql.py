"""DuckDB queries for the intake jobs that need no file decoding."""

from billfold.functions.sql import blank
from billfold.sources.sql import TYPED_JOB_FEED

_INVALID_COLUMN_CASES = ", ".join(
    f"CASE WHEN t.{name} IS NULL AND NOT {blank(f'f.{name}')} THEN '{name}' END"
    for name in (
        "fiscal_year",
        "period_no",
        "job_number",
        "inches",
        "first_issue_date",
        "revenue",
    )
)

TYPED_JOB_LINES = f"""
SELECT t.* EXCLUDE (export_date), nullif(concat_ws(',', {_INVALID_COLUMN_CASES}), '') AS junk_columns
FROM ({TYPED_JOB_FEED}) t JOIN job_feed f ON f.seq = t.seq
"""
