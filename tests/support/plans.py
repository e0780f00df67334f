"""Capture the physical plans a job executes, including those of intermediate actions."""

import contextlib
import re
from collections.abc import Iterator
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.frames import physical_plan

_ACTIONS = {
    DataFrameWriter: ("parquet", "csv"),
    DataFrame: ("collect", "count", "isEmpty", "toArrow"),
}


@contextlib.contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each write or action in ``_ACTIONS`` run inside the block."""
    plans = []

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                physical_plan(target if isinstance(target, DataFrame) else target._df)
            )
            return action(target, *args, **kwargs)

        return wrapper

    with contextlib.ExitStack() as stack:
        for cls, method_names in _ACTIONS.items():
            for method_name in method_names:
                wrapped_action = wrap_action(getattr(cls, method_name))
                stack.enter_context(mock.patch.object(cls, method_name, wrapped_action))
        yield plans


def count_table_scans(table: str, plans: list[str]) -> int:
    """Count the scans of the given Parquet table across the physical plans."""
    return len(re.findall(rf"FileScan .*/{table}\.parquet", "\n".join(plans)))
