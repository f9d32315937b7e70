"""Column utilities shared by the other expression builders."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap ``value`` to block predicate pushdown, which would evaluate it again in the filter."""
    return explode(array(value))
