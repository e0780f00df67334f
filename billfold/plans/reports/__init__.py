"""The four publishers' reports, their individual steps, and the month-end close that runs them."""

from billfold.plans.reports.dashboards import publish_dashboard_files
from billfold.plans.reports.invoices import invoice_report
from billfold.plans.reports.jobs import (
    job_rep_attribution,
    job_report,
    job_report_per_workbook,
    job_revenue_dates,
    job_strategic_flags,
    job_welcome_back,
    revenue_by_market_job,
    section_override_reassign,
)
from billfold.plans.reports.reserved import (
    commission_and_renewal_columns,
    invoice_order_taker_attribution,
)

__all__ = [
    "commission_and_renewal_columns",
    "invoice_order_taker_attribution",
    "invoice_report",
    "job_rep_attribution",
    "job_report",
    "job_report_per_workbook",
    "job_revenue_dates",
    "job_strategic_flags",
    "job_welcome_back",
    "publish_dashboard_files",
    "revenue_by_market_job",
    "section_override_reassign",
]
