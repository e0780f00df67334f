"""Ingestion jobs that validate publisher files, load them and cast their columns."""

from billfold.plans.intake.files import (
    ingest_invoice_workbooks,
    ingest_job_workbooks,
    ingest_line_exports,
    ingest_order_workbooks,
    landed_file_check,
)
from billfold.plans.intake.list_files import ingest_list_files
from billfold.plans.intake.typed_lines import typed_job_lines
from billfold.plans.intake.undeclared import profile_landed_files

__all__ = [
    "ingest_invoice_workbooks",
    "ingest_job_workbooks",
    "ingest_line_exports",
    "ingest_list_files",
    "ingest_order_workbooks",
    "landed_file_check",
    "profile_landed_files",
    "typed_job_lines",
]
