"""Assign global row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from touchline.functions.columns import ColumnOrName
from touchline.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return the rows with a consecutive, zero-based ``number`` in sort order, and the row count.

    Each range partition is sorted and counted by its own task. The partitions are materialized
    before their offsets are computed, so task retries can't change the numbering. Only one row
    per partition is broadcast.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    tagged = materialize(partitioned.withColumns(id_cols))
    stats = tagged.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_serial").alias("base")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    offsets = stats.select("_range", (preceding_rows - col("base")).alias("_shift"))
    numbered = tagged.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias("number")
    )
    return numbered, tagged.count()
