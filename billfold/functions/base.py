"""Safe references to arbitrarily named columns, and the ``column_function`` decorator."""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@functools.cache
def col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots (``Agency comm.``)."""
    return F.col(quoted(name))


def to_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, passing expressions through unchanged."""
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every use, even for each element of an array.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def column_function(
    build: Callable[[Column], Column],
) -> Callable[[ColumnOrName], Column]:
    """Decorate a single-column function so that it also accepts a column name.

    Expressions are cached by column name, since they are immutable and building each node
    takes several JVM calls.
    """
    build_cached = functools.cache(lambda name: build(col(name)))

    @functools.wraps(build)
    def wrapper(column: ColumnOrName) -> Column:
        return build_cached(column) if isinstance(column, str) else build(column)

    return wrapper
