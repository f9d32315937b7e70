"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, struct, to_json, xxhash64

from touchline.functions.columns import ColumnOrName
from touchline.session import get_parallelism

MAX_PUSHDOWN_LIMIT = 1000


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return each group's first ``n`` rows, with a 1-based row number in ``rank_col`` if given.

    Spark applies a limit of up to 1,000 on both sides of the shuffle, so a group of any size
    shuffles at most ``n`` rows per input partition. For higher limits, groups are salted and each
    salt bucket is limited first, to the same effect.
    """
    if n > MAX_PUSHDOWN_LIMIT:
        salt = pmod(
            xxhash64(to_json(struct("*"))), lit(get_parallelism(df.sparkSession))
        )
        df = _limit_per_group(
            df.withColumn("_share", salt), [*keys, "_share"], order, n
        ).drop("_share")
    return _limit_per_group(df, keys, order, n, rank_col)


def _limit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    col_name = rank_col or "_place"
    ranked_df = df.withColumn(
        col_name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_df = ranked_df.filter(col(col_name) <= n)
    return top_df if rank_col else top_df.drop(col_name)
