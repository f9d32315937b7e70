"""Aggregate functions with explicit null handling and ordering."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.functions.columns import ColumnOrName, as_column


def strict_sum(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the sum, or null if any value is null, so missing data never understates a total."""
    total = F.sum(value)
    has_nulls = bool_or(as_column(value).isNull())
    if window is not None:
        total = total.over(window)
        has_nulls = has_nulls.over(window)
    return when(~has_nulls, total)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def collect_ordered_list(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Collect a group's values sorted by ``order_by`` ascending, keeping nulls and duplicates.

    The list is held in memory, so limit the group size first.
    """
    entry = struct(
        as_column(order_by).alias("position"), as_column(value).alias("value")
    )
    return sort_array(collect_list(entry))["value"]
