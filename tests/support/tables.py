"""Helpers for writing small input folders. All names and numbers in the tests are synthetic."""

import datetime
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from billfold.operators.coercion import ColumnType
from billfold.publishers import PUBLISHERS
from billfold.sources.schemas import Table

JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime.date(2025, month, 3) for month in range(1, 5)
)


def _feed_schema(feed: Table) -> pa.Schema:
    numeric_types = {
        ColumnType.WHOLE: pa.int64(),
        ColumnType.NUMBER: pa.float64(),
        ColumnType.MONEY: pa.float64(),
    }
    arrow_types = numeric_types if feed.strict else {}
    columns = {
        field.name: arrow_types.get(field.kind, pa.string()) for field in feed.fields
    }
    return pa.schema({"seq": pa.int64(), "export_date": pa.date32(), **columns})


def _list_schema(column_names: str) -> pa.Schema:
    return pa.schema(
        {
            name: pa.int64() if name == "seq" else pa.string()
            for name in column_names.split()
        }
    )


SCHEMAS = {
    **{
        publisher.feed.name: _feed_schema(publisher.feed)
        for publisher in PUBLISHERS.values()
    },
    "pub_markets": _list_schema("pub market"),
    "rep_roster": _list_schema("agent_names systems"),
    "strategic_accounts": _list_schema(
        "seq account_number complete_name company strategic_end_date salesperson"
    ),
    "order_lists": _list_schema(
        "seq list_name order_number company salesperson end_date immigration_order"
    ),
    "fiscal_calendar": _list_schema(
        "seq period_num alder_start alder_close dogwood_start"
    ),
    "class_categories": _list_schema("seq class_code ad_category"),
    "supplied_report": _list_schema("job_number sum_of_revenue full_name_lf"),
    "order_takers": _list_schema("seq list_name order_number order_taker"),
    "landed_files": pa.schema(
        {
            "file_id": pa.int64(),
            "publisher": pa.string(),
            "file_name": pa.string(),
            "landed_at": pa.timestamp("us"),
            "file_bytes": pa.binary(),
        }
    ),
}

_DEFAULT_COMPANIES = "Alder, Birch, Cedar"
_SEED_ROWS = {
    "pub_markets": [{"pub": "Gazette", "market": "East"}],
    "strategic_accounts": [
        {"company": _DEFAULT_COMPANIES, "strategic_end_date": "2030-01-01"}
    ],
    "order_lists": [
        {
            "list_name": "welcome_back",
            "company": _DEFAULT_COMPANIES,
            "end_date": "2030-01-01",
        }
    ],
    "fiscal_calendar": [{"period_num": "1", "alder_start": "2019-01-07"}],
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table in the stored schema. Missing values are null; ``seq`` is the row number."""
    rows_with_defaults = [
        {"seq": seq, "export_date": JANUARY, **row} for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, SCHEMAS[table_name])


class InputFolder(os.PathLike):
    """A folder containing every input table, usable as a job's input path."""

    def __init__(self, path: Path):
        self.path = path
        self._rows = {}
        path.mkdir(parents=True, exist_ok=True)
        self.replace(**{name: _SEED_ROWS.get(name, []) for name in SCHEMAS})

    def __fspath__(self) -> str:
        return str(self.path)

    def add(self, **tables: list[dict]) -> "InputFolder":
        return self.replace(
            **{name: self._rows[name] + rows for name, rows in tables.items()}
        )

    def replace(self, **tables: list[dict]) -> "InputFolder":
        """Overwrite the given tables, reversing the rows so jobs must rely on ``seq`` for ordering."""
        for name, rows in tables.items():
            self._rows[name] = rows
            self.store(name, make_arrow_table(name, rows)[::-1])
        return self

    def store(self, table_name: str, table: pa.Table) -> None:
        pq.write_table(table, self.path / f"{table_name}.parquet")

    def drop_column(self, table_name: str, column: str) -> None:
        self.store(
            table_name,
            pq.read_table(self.path / f"{table_name}.parquet").drop_columns([column]),
        )


def make_job_line(job: object, revenue: object, **cells: object) -> dict:
    line = {"job_number": job, "revenue": revenue}
    return {
        "pub": "Gazette",
        **{k: None if v is None else str(v) for k, v in line.items()},
        **cells,
    }


def account(company: str, end_date: str | None, **cells: str | None) -> dict:
    return {"company": company, "strategic_end_date": end_date, **cells}


def make_order_list_entry(
    list_name: str, order_number: str | None, **cells: str | None
) -> dict:
    return {"list_name": list_name, "order_number": order_number, **cells}
