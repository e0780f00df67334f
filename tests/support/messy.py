"""Generate a synthetic input folder with dirty data and skewed keys."""

import datetime
import random
from pathlib import Path

from billfold.operators.coercion import ColumnType
from billfold.publishers import PUBLISHERS, Publisher
from tests.support.tables import InputFolder

BLANKS = [None, "", " ", "\t\xa0"]
ORDERS = ["7"] * 10 + [
    "7.0",
    " 7 ",
    "007",
    "23",
    "123",
    "1,200",
    "1200",
    "1.2e3",
    "1.5",
    "WEB-1",
]
ORDERS += ["web-1\xa0", "<NA>", *map(str, range(30, 70)), *BLANKS]
ACCOUNTS = ["41"] * 5 + [
    "41.0",
    "041",
    "AC-2",
    " ac-2.00",
    ".0",
    *map(str, range(42, 50)),
    *BLANKS,
]
NAMES = [
    "Weiß & Co",
    "WEISS & CO ",
    "Café Luna",
    "Cafe Luna",
    'The "Inn",\nLtd',
    "Orr",
    "NA",
]
NAMES += ["Oak", "Elm", "Yew", *BLANKS]
REPS = [
    "Assigned, Not",
    " house, HOUSE",
    "Orvack, Tessamy",
    "orvack, tessamy",
    "zzKelumb, Joravy ",
]
REPS += ["Strauß, Ada", "STRAUSS, ADA\t", "Bell, Bo", *BLANKS]
AMOUNTS = [
    "10",
    "-10",
    "0.1",
    "0.2",
    "-0.3",
    "0",
    " 5.00005 ",
    "-5.00005",
    "25e-1",
    "+.5",
    "1e13",
]
AMOUNTS += ["1,200", "$5", "12d", "NaN", *BLANKS]
DOUBLES = [
    10.0,
    10.0,
    -10.0,
    0.1,
    0.2,
    -0.3,
    0.0,
    -0.0,
    5.00005,
    1e13,
    float("inf"),
    None,
]
DATES = [
    "2025-03-01",
    "3/1/2025",
    "3/1/25 0:00",
    "03/01/2025 9:30",
    "\t2025-03-01 09:30:01 ",
]
DATES += [
    "2024-02-29",
    "7/4/24",
    "1/9/23",
    "10/15/2024",
    "2025-10-15",
    "1/12/26 23:59",
    "1/13/26",
]
DATES += ["2025-02-29", " 2/30/24", "2025-3-1", "3/1/25 24:00", "TBD", *BLANKS]
PUBS = ["Gazette"] * 4 + [
    " GAZETTE",
    "Herald",
    "Post",
    "Times",
    "Twice",
    "Unlisted",
    *BLANKS,
]
SECTIONS = [
    "House Death Notices",
    " House Death Notices\t",
    "house death notices",
    "Cars",
    "CARS ",
]
SECTIONS += ["Sunday House Death Notices", "Homes", *BLANKS]
COMPANIES = [
    "Alder",
    "BIRCH ",
    "Cedar Media",
    "alder / birch, cedar",
    "Dogwood",
    "Elm",
    None,
]
FLAG_VALUES = ["Y", "y ", "N", "N", "n", "Yes", "nan", *BLANKS]
EXPORT_DATES = [datetime.date(2025, month, 3) for month in (1, 2, 4, 5, 9)]

_VALUES_BY_COLUMN = {
    "pub": PUBS,
    "section_name": SECTIONS,
    "immigration_ad": FLAG_VALUES,
    "fiscal_year": ["2024", "2025", "2025.0", "1999", "FY25", None],
    "period_no": ["1", "3", "03", "3.0", "12", "13", "P3", None],
    "fiscal_period_no": [1.0, 3.0, 3.5, None],
    "parent_acct_no": [*map(float, range(40, 52)), 41.5, None],
    "ad_type": ["Display", "display ", "LEGAL Notice", *BLANKS],
    "ad_vertical": ["Legal", "obituaries", "Retail", " ", None],
    "classification": ["Legal Daily", "Cars", None],
    "order_taker": REPS,
    "border": ["true", " FALSE"],
    "house_ad": ["0", "+1", " 012"],
}


def _build_value_pools(publisher: Publisher) -> dict[str, list]:
    feed = publisher.feed
    pools = dict.fromkeys(feed.columns, ["a", "A ", "b", "", None])
    for name, column_type in feed.kinds.items():
        numbers = (
            ([7, 23, None] if column_type is ColumnType.WHOLE else DOUBLES)
            if feed.strict
            else AMOUNTS
        )
        pools[name] = DATES if column_type.is_temporal else numbers
    orders = [7] * 15 + [23, 123, 1200, None, *range(30, 70)]
    accounts = [41.0] * 5 + [41.5, None, *map(float, range(42, 50))]
    pools |= {
        publisher.order: (
            orders if feed.strict and publisher.order in feed.kinds else ORDERS
        ),
        publisher.account: accounts if feed.strict else ACCOUNTS,
        publisher.advertiser: NAMES,
        publisher.rep: REPS,
        publisher.ad_date: DATES,
        **_VALUES_BY_COLUMN,
    }
    return {name: pools[name] for name in feed.columns}


def make_messy_folder(path: Path, seed: int = 1) -> InputFolder:
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 5)

    feeds = {
        publisher.feed.name: [
            {**row, "export_date": rng.choice(EXPORT_DATES)}
            for row in generate_rows(400, **_build_value_pools(publisher))
        ]
        for publisher in PUBLISHERS.values()
    }
    markets = [
        ("Gazette", "A"),
        ("herald ", "A1"),
        ("Post", "nan"),
        ("Times", " A"),
        (None, "B"),
    ]
    markets += [("Times", "B"), ("Twice", None), ("Twice", " "), ("", "B")]
    return InputFolder(path).replace(
        **feeds,
        pub_markets=[{"pub": pub, "market": market} for pub, market in markets],
        rep_roster=generate_rows(14, agent_names=REPS, systems=COMPANIES),
        strategic_accounts=generate_rows(
            60,
            account_number=ACCOUNTS,
            complete_name=NAMES,
            company=COMPANIES,
            strategic_end_date=DATES,
            salesperson=REPS,
        ),
        order_lists=generate_rows(
            200,
            list_name=[
                "job_agents",
                "strategic",
                "welcome_back",
                "immigration",
                "Strategic",
            ],
            order_number=[*ORDERS, "99", "031"],
            company=COMPANIES,
            salesperson=REPS,
            end_date=DATES,
            immigration_order=["1", " TRUE", "false", "Y", "1.0", None],
        ),
        fiscal_calendar=generate_rows(
            20,
            period_num=["1", "3.0", " 3", "03", "12", "Total", *BLANKS],
            alder_start=DATES,
            alder_close=DATES,
            dogwood_start=DATES,
        ),
        class_categories=generate_rows(
            8, class_code=SECTIONS, ad_category=["Auto", "Other", "", None]
        ),
        supplied_report=generate_rows(
            30,
            job_number=["A7", "a7", "A7 ", "A123", "7", "B<NA>", *BLANKS],
            sum_of_revenue=AMOUNTS,
            full_name_lf=REPS,
        ),
        order_takers=generate_rows(
            12,
            list_name=["legal", "obituary", "Legal"],
            order_number=ORDERS,
            order_taker=REPS,
        ),
    )
