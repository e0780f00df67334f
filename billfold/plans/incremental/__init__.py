"""Jobs that incrementally update stored tables from new exports, corrections and reference lists."""

from billfold.plans.incremental.job_revenue import (
    job_revenue_restatements,
    upsert_job_revenue,
)

__all__ = [
    "job_revenue_restatements",
    "upsert_job_revenue",
]
