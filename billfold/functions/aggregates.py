"""Deterministic aggregates, independent of partitioning and physical row order.

"First" and "last" always refer to an explicit ordering column with each row's position in file
order. All of these support partial aggregation, so large groups are reduced before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.base import ColumnOrName, quoted, to_column
from billfold.functions.numbers import MONEY_TOTAL

SEQ = "seq"


def first_present(name: str, order: str = SEQ) -> Column:
    """Return a column's first non-null value in each group, keeping the column name."""
    value = quoted(name)
    return F.expr(
        f"min_by({value}, if({value} IS NULL, NULL, {quoted(order)})) AS {value}"
    )


def first_sighting(name: str, order: str = SEQ) -> Column:
    """Like ``first_present``, but return a struct of the row position (``place``) and ``value``.

    Results from multiple batches can be merged with ``min``.
    """
    value = quoted(name)
    struct_sql = f"named_struct('place', {quoted(order)}, 'value', {value})"
    return F.expr(f"min(if({value} IS NULL, NULL, {struct_sql})) AS {value}")


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by ``where``. Return 0 if there are none."""
    amount = to_column(amount)
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.zeroifnull(F.sum(filtered_amount)).cast(MONEY_TOTAL)
