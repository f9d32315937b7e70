"""Sort keys for rankings.

Each key is a plain value to sort ascending, so it works in both window ordering and comparisons.
Scores are rounded first so that floating-point sums of the same values tie in any summation order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from touchline.functions.columns import ColumnOrName

COMPARED_DECIMALS = 9


def comparable(score: ColumnOrName) -> Column:
    return F.round(score, COMPARED_DECIMALS)


def highest_first(score: ColumnOrName, *, nulls_first: bool = False) -> Column:
    return coalesce(-comparable(score), lit(-math.inf if nulls_first else math.inf))


def lowest_first(score: ColumnOrName) -> Column:
    """Return a sort key that orders scores ascending, with nulls last."""
    return coalesce(comparable(score), lit(math.inf))
