"""Data quality audits of feeds, reference lists and reports: dropped, duplicate and unmatched rows."""

from billfold.plans.audits.conflicts import conflict_summary, immigration_conflicts
from billfold.plans.audits.feeds import (
    credit_matching,
    declared_type_violations,
    profile_columns,
    repeated_billing_lines,
)

__all__ = [
    "conflict_summary",
    "credit_matching",
    "declared_type_violations",
    "immigration_conflicts",
    "profile_columns",
    "repeated_billing_lines",
]
