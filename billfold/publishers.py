"""Configuration for the four publishers: feeds, column mappings and report layouts."""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass

from billfold.operators.programmes import MatchKey
from billfold.operators.reps import RepRules
from billfold.sources.schemas import (
    INVOICE_FEED,
    JOB_FEED,
    LINE_FEED,
    ORDER_FEED,
    Table,
)

# Default as-of date for jobs called from Python. The CLI defaults to the current date instead.
CLOSE_DATE = datetime.date(2025, 10, 15)


@dataclass(frozen=True)
class Publisher:
    """Per-publisher configuration used by the shared pipeline steps.

    Attributes:
        name: The publisher's name in the shared reference lists.
        feed: The source table of billing lines.
        order, account, advertiser, rep, ad_date, amount: The feed column name for each field.
            ``account`` is None if the feed has no account numbers.
        layout: Ordered mapping of report columns to the headers used by dashboards.
            Some columns are only reserved; a report omits any that it does not compute.
        report_key: The column that identifies a report row, also used as the sort key.
        report_amount: The report's revenue column.
        strategic_flag, welcome_back_flag: The report's programme flag columns, if any.
        essential_lists: Required reference lists. The report fails if any has no usable rows.
    """

    name: str
    feed: Table
    order: str
    account: str | None
    advertiser: str
    rep: str
    ad_date: str
    amount: str
    layout: dict[str, str]
    report_key: str
    report_amount: str
    strategic_flag: str | None = None
    welcome_back_flag: str | None = None
    essential_lists: tuple[str, ...] = ()

    @property
    def match_keys(self) -> list[MatchKey]:
        """Strategic account join keys in priority order: account number if available, then name."""
        account_keys = (
            [MatchKey("account", self.account, "account_number")]
            if self.account
            else []
        )
        return [*account_keys, MatchKey("name", self.advertiser, "complete_name")]


ALDER = Publisher(
    name="Alder",
    feed=JOB_FEED,
    order="job_number",
    account="child_acct_no",
    advertiser="child_acct_name",
    rep="full_name_lf",
    ad_date="first_issue_date",
    amount="revenue",
    layout={
        "job_number": "Job Number",
        "sum_of_revenue": "Sum of 'Revenue'",
        "fiscal_year": "Year",
        "period_no": "Period #",
        "job_number_plus": "Job Number +",
        "child_acct_no": "Child Acct #",
        "inches": "Inches",
        "ad_type": "Ad Type",
        "section_name": "Section",
        "class_code": "Class Code",
        "worev_bill_cycle": "WoRev Bill Cycle",
        "child_acct_name": "Child Acct Name",
        "first_issue_date": "First Issue Date",
        "full_name_lf": "Full Name LF",
        "commission_rep": "Commission Rep",
        "msp_label": "MSP/non-MSP",
        "business_unit_gl": "Business Unit GL",
        "gl_lob_l1": "GL_LOB_L1",
        "pub": "Pub",
        "revenue": "Revenue",
        "count_of_matches": "Count of matches",
        "verified_strategic": "Verified Strategic",
        "welcome_back": "Welcome Back",
        "renewal": "Renewal",
        "revenue_date": "Revenue Date",
        "prior_bill": "Prior Bill",
    },
    report_key="job_number",
    report_amount="sum_of_revenue",
    strategic_flag="verified_strategic",
    welcome_back_flag="welcome_back",
    essential_lists=("strategic_accounts", "welcome_back", "calendar"),
)

BIRCH = Publisher(
    name="Birch",
    feed=ORDER_FEED,
    order="order_no",
    account=None,
    advertiser="customer_name",
    rep="booking_person",
    ad_date="publication_date",
    amount="net",
    layout={
        "order_no": "Order #",
        "sum_of_net": "Sum of 'Net'",
        "booking_person": "Booking person",
        "commission_rep": "Commission Rep",
        "pat": "Pat",
        "publication_date": "Publication date",
        "media": "Media",
        "section_name": "Section",
        "msp": "MSP",
        "customer_name": "Customer",
        "ad_no": "Ad #",
        "order_no_plus": "Order # +",
        "gross": "Gross",
        "extra": "Extra",
        "discount": "Discount",
        "agency_comm": "Agency comm.",
        "pct_disc": "% disc.",
        "count_of_matches": "Count of matches",
        "revenue_date": "Revenue Date",
        "wb_3_6": "WB 3-6",
        "wb_7_12": "WB 7-12",
        "wb_12_plus": "WB 12+",
        "verified_strategic": "Verified Strategic",
    },
    report_key="order_no",
    report_amount="sum_of_net",
    strategic_flag="verified_strategic",
    welcome_back_flag="wb_3_6",
    essential_lists=("strategic_accounts", "welcome_back"),
)

_CEDAR_EXCLUDED_COLUMNS = ("lineitem_id", "original_sold_amount")

CEDAR = Publisher(
    name="Cedar",
    feed=LINE_FEED,
    order="order_urn",
    account="customer_urn",
    advertiser="customer_name",
    rep="operator_name",
    ad_date="insert_date",
    amount="insert_net_price",
    layout={
        name: name
        for name in ("seq", *LINE_FEED.columns, "revenue_date")
        if name not in _CEDAR_EXCLUDED_COLUMNS
    }
    | {"strategic_flag": "Strategic_Flag"},
    report_key="seq",
    report_amount="insert_net_price",
    strategic_flag="strategic_flag",
    essential_lists=("strategic_accounts",),
)

DOGWOOD = Publisher(
    name="Dogwood",
    feed=INVOICE_FEED,
    order="order_no",
    account="child_acct_no",
    advertiser="child_acct",
    rep="sales_rep",
    ad_date="issue_date",
    amount="revenue",
    layout={
        "seq": "seq",
        "child_acct_no": "Child Acct #",
        "business_unit": "Business Unit",
        "job_no": "Job #",
        "order_no": "Order #",
        "issue_date": "Issue Date",
        "invoice_date": "Invoice Date",
        "invoice_no": "Invoice #",
        "revenue": "Revenue",
        "channel_group": "Channel Group",
        "edition_pub": "Edition Pub",
        "fiscal_week_no": "Fiscal Week #",
        "section_name": "Section",
        "ad_vertical": "Ad Vertical",
        "fiscal_period_no": "Fiscal Period #",
        "entry_date": "Entry Date",
        "employee_name": "Employee Name",
        "legal_order_taker": "Legal ordertaker",
        "obit_order_taker": "Obit ordertaker",
        "revenue_date": "RevenueDate",
        "strategic_flag": "Strategic Flag",
    },
    report_key="seq",
    report_amount="revenue",
)

PUBLISHERS = {publisher.name: publisher for publisher in (ALDER, BIRCH, CEDAR, DOGWOOD)}

ALDER_REP_RULES = RepRules(
    publisher=ALDER.name,
    house_rep="House, House",
    placeholders=("Assigned, Not", "House, House"),
    desk_section="House Death Notices",
    desk_reps=(
        "Orvack, Tessamy",
        "zzDruvel, Olwyth",
        "zzFenosk, Maribet",
        "zzKelumb, Joravy",
        "zzWenirth, Pasko",
    ),
)

BIRCH_REP_RULES = RepRules(
    publisher=BIRCH.name, house_rep=ALDER_REP_RULES.house_rep, rep=BIRCH.rep
)


def get_publishers_by_name(names: Iterable[str]) -> list[Publisher]:
    """Return the named publishers in input order, ignoring duplicate names."""
    unique_names = list(dict.fromkeys(names))
    if not unique_names or not set(unique_names) <= set(PUBLISHERS):
        raise ValueError(
            f"choose publishers from {', '.join(PUBLISHERS)}; got {unique_names}"
        )
    return [PUBLISHERS[name] for name in unique_names]
