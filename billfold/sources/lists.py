"""Shared reference lists, filtered by publisher."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.errors import UnusableReferenceListError
from billfold.operators.columns import union_by_name
from billfold.operators.lists import filter_by_publisher, filter_valid_dates
from billfold.operators.revenue_dates import get_publisher_calendar
from billfold.sources import schemas
from billfold.sources.inputs import Inputs


class Lists:
    """The reference list rows that apply to one publisher. Each list is loaded on first access."""

    def __init__(self, inputs: Inputs, publisher: str):
        self._inputs = inputs
        self.publisher = publisher

    @cached_property
    def roster(self) -> DataFrame:
        return filter_by_publisher(
            self._inputs.raw(schemas.REP_ROSTER), "systems", self.publisher
        )

    @cached_property
    def listed_accounts(self) -> DataFrame:
        """All the publisher's strategic accounts, including those without a valid end date."""
        return self._serving(self._inputs.raw(schemas.STRATEGIC_ACCOUNTS))

    @cached_property
    def strategic_accounts(self) -> DataFrame:
        return filter_valid_dates(self.listed_accounts, "strategic_end_date")

    @cached_property
    def strategic_orders(self) -> DataFrame:
        return self._serving(self._inputs.order_list(schemas.STRATEGIC_ORDERS))

    @cached_property
    def listed_returns(self) -> DataFrame:
        """All the publisher's welcome-back orders, including those without a valid end date."""
        return self._serving(self._inputs.order_list(schemas.WELCOME_BACK))

    @cached_property
    def welcome_back(self) -> DataFrame:
        return filter_valid_dates(self.listed_returns, "end_date")

    @cached_property
    def calendar(self) -> DataFrame:
        return get_publisher_calendar(
            self._inputs.raw(schemas.FISCAL_CALENDAR), self.publisher
        )

    @cached_property
    def job_agents(self) -> DataFrame:
        return self._inputs.order_list(schemas.JOB_AGENTS)

    @cached_property
    def rulings(self) -> DataFrame:
        return self._inputs.order_list(schemas.IMMIGRATION_OVERRIDES)

    @cached_property
    def categories(self) -> DataFrame:
        return self._inputs.raw(schemas.CLASS_CATEGORIES)

    def sizes(self, *names: str) -> dict[str, int]:
        """Return the row count of each named list, computed in a single pass."""
        if not names:
            return {}
        df = union_by_name(
            getattr(self, name).select(F.lit(name).alias("list")) for name in names
        )
        return dict.fromkeys(names, 0) | dict(df.groupBy("list").count().collect())

    def require_usable(self, *names: str) -> dict[str, int]:
        """Return the row count of each named list, raising if any list is empty.

        An empty list would silently turn every flag off.
        """
        row_counts = self.sizes(*names)
        if empty_lists := [name for name, count in row_counts.items() if count == 0]:
            raise UnusableReferenceListError(self.publisher, empty_lists)
        return row_counts

    def _serving(self, df: DataFrame) -> DataFrame:
        return filter_by_publisher(df, "company", self.publisher)
