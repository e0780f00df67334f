"""Schemas for the four billing feeds and the manually maintained reference lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from billfold.operators.coercion import ColumnType, coerce_lenient

EXPORT_DATE = "export_date"


@dataclass(frozen=True)
class Field:
    """A column definition: name, type and source file header (defaults to the name).

    An ``optional`` column may be missing. Jobs that need it must require it themselves.
    """

    name: str
    kind: ColumnType = ColumnType.TEXT
    header: str = ""
    optional: bool = False

    def __post_init__(self):
        object.__setattr__(self, "header", self.header or self.name)


@dataclass(frozen=True)
class Table:
    """The schema and read settings of an input table.

    Attributes:
        name: The table's name in an input folder.
        fields: The column definitions, in order.
        sheet: The name or zero-based index of the workbook sheet to read.
        strict: Whether an invalid numeric value rejects the file instead of being read as null.
        ordered: Whether row order matters, in which case a ``seq`` column is required.
        undeclared: The type of any columns not listed in ``fields``.
    """

    name: str
    fields: tuple[Field, ...]
    sheet: str | int = 0
    strict: bool = False
    ordered: bool = True
    undeclared: ColumnType = ColumnType.TEXT

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.optional]

    @property
    def headers(self) -> dict[str, str]:
        return {field.name: field.header for field in self.fields}

    @property
    def kinds(self) -> dict[str, ColumnType]:
        """The types of the non-text columns, keyed by column name."""
        return {
            field.name: field.kind
            for field in self.fields
            if field.kind is not ColumnType.TEXT
        }

    @property
    def numeric_kinds(self) -> dict[str, ColumnType]:
        return {name: dtype for name, dtype in self.kinds.items() if dtype.is_numeric}

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types; invalid values become null."""
        return coerce_lenient(df, self.kinds)


# Alder's export schema: column names, types and workbook headers.
JOB_FEED = Table(
    "job_feed",
    (
        Field("fiscal_year", ColumnType.WHOLE, "Year"),
        Field("period_no", ColumnType.WHOLE, "Period #"),
        Field("job_number", ColumnType.WHOLE, "Job Number"),
        Field("child_acct_no", ColumnType.TEXT, "Child Acct #"),
        Field("inches", ColumnType.NUMBER, "Inches"),
        Field("ad_type", ColumnType.TEXT, "Ad Type"),
        Field("section_name", ColumnType.TEXT, "Section"),
        Field("class_code", ColumnType.TEXT, "Class Code"),
        Field("worev_bill_cycle", ColumnType.TEXT, "WoRev Bill Cycle"),
        Field("child_acct_name", ColumnType.TEXT, "Child Acct Name"),
        Field("first_issue_date", ColumnType.DAY, "First Issue Date"),
        Field("full_name_lf", ColumnType.TEXT, "Full Name LF"),
        Field("business_unit_gl", ColumnType.TEXT, "Business Unit GL"),
        Field("gl_lob_l1", ColumnType.TEXT, "GL_LOB_L1"),
        Field("pub", ColumnType.TEXT, "Pub"),
        Field("revenue", ColumnType.MONEY, "Revenue"),
    ),
    sheet="Raw",
)

# Birch's export schema: column names, types and workbook headers.
ORDER_FEED = Table(
    "order_feed",
    (
        Field("booking_person", ColumnType.TEXT, "Booking person"),
        Field("pat", ColumnType.TEXT, "Pat"),
        Field("publication_date", ColumnType.DAY, "Publication date"),
        Field("media", ColumnType.TEXT, "Media"),
        Field("section_name", ColumnType.TEXT, "Section"),
        Field("customer_name", ColumnType.TEXT, "Customer"),
        Field("ad_no", ColumnType.WHOLE, "Ad #"),
        Field("order_no", ColumnType.WHOLE, "Order #"),
        Field("gross", ColumnType.MONEY, "Gross"),
        Field("extra", ColumnType.MONEY, "Extra"),
        Field("discount", ColumnType.MONEY, "Discount"),
        Field("agency_comm", ColumnType.MONEY, "Agency comm."),
        Field("net", ColumnType.MONEY, "Net"),
        Field("pct_disc", ColumnType.NUMBER, "% disc."),
    ),
    sheet="Raw",
    strict=True,
)

# Cedar's export schema: column names and types. The CSV headers match the column names.
LINE_FEED = Table(
    "line_feed",
    (
        Field("order_urn"),
        Field("customer_urn"),
        Field("customer_number", ColumnType.NUMBER),
        Field("customer_name"),
        Field("agency_urn"),
        Field("agency_number", ColumnType.NUMBER),
        Field("agency_name"),
        Field("title_type1"),
        Field("title_name"),
        Field("page_group"),
        Field("ad_class"),
        Field("ad_position"),
        Field("ad_style"),
        Field("border"),
        Field("ft_campaign_id", ColumnType.NUMBER),
        Field("lineitem_id", ColumnType.NUMBER),
        Field("insert_date"),
        Field("stop_date"),
        Field("number_dates", ColumnType.NUMBER),
        Field("ad_size"),
        Field("hj_columns", ColumnType.WHOLE),
        Field("hj_depth", ColumnType.NUMBER),
        Field("hj_width", ColumnType.NUMBER),
        Field("hj_lines", ColumnType.NUMBER),
        Field("insert_net_price", ColumnType.MONEY),
        Field("insert_gross_price", ColumnType.MONEY),
        Field("insert_tax", ColumnType.MONEY),
        Field("insert_tax_rate", ColumnType.NUMBER),
        Field("row_net_price", ColumnType.MONEY),
        Field("row_gross_price", ColumnType.MONEY),
        Field("reason_code"),
        Field("reason_description"),
        Field("ad_color"),
        Field("po_number"),
        Field("style_type"),
        Field("first_date"),
        Field("last_date"),
        Field("edzone"),
        Field("invoice_text"),
        Field("physical_inserts", ColumnType.NUMBER),
        Field("number_of_pages", ColumnType.WHOLE),
        Field("advertiser_type"),
        Field("create_time"),
        Field("update_time"),
        Field("booking_notes"),
        Field("package_name"),
        Field("payment"),
        Field("ad_source", ColumnType.NUMBER),
        Field("scrutiny", ColumnType.NUMBER),
        Field("immigration_ad"),
        Field("summary_class"),
        Field("external_ad_id"),
        Field("order_keyer"),
        Field("team_keyer"),
        Field("operator_name"),
        Field("scrutiny_release_operator"),
        Field("team_name"),
        Field("order_taker"),
        Field("sales_rep"),
        Field("srwork_responsibility"),
        Field("house_ad", ColumnType.WHOLE),
        Field("insert_text_version", ColumnType.WHOLE),
        Field("contract_id", ColumnType.NUMBER),
        Field("original_sold_amount", ColumnType.MONEY),
    ),
)

# Dogwood's export schema: column names, types and workbook headers.
INVOICE_FEED = Table(
    "invoice_feed",
    (
        Field("parent_acct", ColumnType.TEXT, "Parent Acct"),
        Field("parent_acct_no", ColumnType.NUMBER, "Parent Acct #"),
        Field("child_acct", ColumnType.TEXT, "Child Acct"),
        Field("child_acct_no", ColumnType.NUMBER, "Child Acct #"),
        Field("business_unit", ColumnType.TEXT, "Business Unit"),
        Field("job_no", ColumnType.TEXT, "Job #"),
        Field("order_no", ColumnType.TEXT, "Order #"),
        Field("external_order_no", ColumnType.TEXT, "External Order #"),
        Field("entry_date", ColumnType.DAY, "Entry Date"),
        Field("issue_date", ColumnType.DAY, "Issue Date"),
        Field("invoice_date", ColumnType.DAY, "Invoice Date"),
        Field("invoice_no", ColumnType.TEXT, "Invoice #"),
        Field("fiscal_period_no", ColumnType.NUMBER, "Fiscal Period #"),
        Field("fiscal_week_no", ColumnType.NUMBER, "Fiscal Week #"),
        Field("revenue", ColumnType.MONEY, "Revenue"),
        Field("channel_group", ColumnType.TEXT, "Channel Group"),
        Field("edition_pub", ColumnType.TEXT, "Edition Pub"),
        Field("section_name", ColumnType.TEXT, "Section"),
        Field("ad_vertical", ColumnType.TEXT, "Ad Vertical"),
        Field("classification", ColumnType.TEXT, "Classification"),
        Field("sales_team_name", ColumnType.TEXT, "Sales Team Name"),
        Field("sales_rep", ColumnType.TEXT, "Sales Rep"),
        Field("order_taker", ColumnType.TEXT, "Order Taker"),
    ),
    strict=True,
)

# Manually maintained reference lists: the columns that jobs read and their spreadsheet headers.
PUB_MARKETS = Table(
    "pub_markets",
    (Field("pub", ColumnType.TEXT, "Pub"), Field("market", ColumnType.TEXT, "Market")),
    sheet="Pub Market List",
    ordered=False,
)

REP_ROSTER = Table(
    "rep_roster",
    (
        Field("agent_names", ColumnType.TEXT, "Agent Names"),
        Field("systems", ColumnType.TEXT, "System(s)"),
        Field("full_name", ColumnType.TEXT, "Full Name", optional=True),
    ),
    ordered=False,
)

STRATEGIC_ACCOUNTS = Table(
    "strategic_accounts",
    (
        Field("account_number", ColumnType.TEXT, "Account Number"),
        Field("complete_name", ColumnType.TEXT, "Complete Name"),
        Field("company", ColumnType.TEXT, "Company"),
        Field("strategic_end_date", ColumnType.TIME, "Strategic End Date"),
        Field("salesperson", ColumnType.TEXT, "Salesperson", optional=True),
    ),
)

CLASS_CATEGORIES = Table(
    "class_categories",
    (
        Field("class_code", ColumnType.TEXT, "Class Code in Client Data"),
        Field("ad_category", ColumnType.TEXT, "Ad Category"),
    ),
)

SUPPLIED_REPORT = Table(
    "supplied_report",
    (
        Field("job_number", ColumnType.TEXT, "Job Number"),
        Field("sum_of_revenue", ColumnType.MONEY, "Sum of 'Revenue'"),
        Field("full_name_lf", ColumnType.TEXT, "Full Name LF"),
    ),
    ordered=False,
)

# The calendar's headers vary, so its columns are resolved at runtime.
FISCAL_CALENDAR = Table("fiscal_calendar", (), undeclared=ColumnType.DAY)

# Order-level lists are stored either separately or stacked in one table, with ``list_name`` as
# the discriminator column.
STACKED_ORDER_LISTS = Table("order_lists", (Field("list_name"),))

JOB_AGENTS = Table(
    "job_agents",
    (
        Field("order_number", ColumnType.TEXT, "Job #"),
        Field("salesperson", ColumnType.TEXT, "MSP Agent"),
    ),
)

STRATEGIC_ORDERS = Table(
    "strategic",
    (
        Field("order_number", ColumnType.TEXT, "Order Number"),
        Field("company", ColumnType.TEXT, "Company"),
        Field("salesperson", ColumnType.TEXT, "Salesperson", optional=True),
    ),
)

WELCOME_BACK = Table(
    "welcome_back",
    (
        Field("order_number", ColumnType.TEXT, "Order Number"),
        Field("company", ColumnType.TEXT, "Company"),
        Field("end_date", ColumnType.TIME, "Welcome Back End Date"),
    ),
)

IMMIGRATION_OVERRIDES = Table(
    "immigration",
    (
        Field("order_number", ColumnType.TEXT, "Order Number"),
        Field("immigration_order", ColumnType.TEXT, "Immigration Order"),
    ),
)

# The order taker for each Dogwood order at the ``legal`` or ``obituary`` desk.
ORDER_TAKERS = Table(
    "order_takers", (Field("list_name"), Field("order_number"), Field("order_taker"))
)

FEEDS = (JOB_FEED, ORDER_FEED, LINE_FEED, INVOICE_FEED)
ORDER_LISTS = (JOB_AGENTS, STRATEGIC_ORDERS, WELCOME_BACK, IMMIGRATION_OVERRIDES)
REPORT_LISTS = (
    STRATEGIC_ACCOUNTS,
    *ORDER_LISTS,
    REP_ROSTER,
    PUB_MARKETS,
    FISCAL_CALENDAR,
    CLASS_CATEGORIES,
)
TABLES = (*FEEDS, *REPORT_LISTS, STACKED_ORDER_LISTS, SUPPLIED_REPORT, ORDER_TAKERS)
