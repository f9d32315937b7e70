"""Skew-tolerant window calculations.

A window sorts each group in a single task, which is a bottleneck when one league or player holds a
third of a table. ``GroupOrder`` checks for skewed groups first. If there are none, it uses a plain
window. Otherwise it range-partitions them into slices, runs the window per slice and corrects the
results across slice boundaries. Sliced rows are materialized so that chained steps are evaluated
only once. The choice of boundaries affects only load balancing, never the result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, as_column, pushdown_barrier
from touchline.operators.copies import (
    SAMPLES_PER_TASK,
    SizeEstimate,
    distinct_by_group,
    estimate_size,
    is_small_table,
    spread,
)
from touchline.session import SHUFFLE_SETTING, group_rows
from touchline.sources.scratch import materialize

# Limits the size of both broadcast tables below. On larger data the slices grow instead.
MAX_CUTS = 16_383

_SLICE, _IS_CUT = "_slice", "_is_cut"


class GroupOrder:
    """An ordering within each group of ``rows``, reusable on any DataFrame derived from it.

    ``order`` takes expressions without a sort direction, each sorted ascending. The last must be
    unique within a group. ``rows`` is evaluated more than once, so materialize it first if it is
    expensive to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        known_to_fit: bool = False,
    ):
        self._keys = list(keys)
        self._order = [as_column(term) for term in order]
        self._whole = Window.partitionBy(*keys).orderBy(*order)
        self._within_slice = Window.partitionBy(*keys, _SLICE).orderBy(*order)
        fits = known_to_fit or is_small_table(rows)
        self._cuts, self._most_cuts, self._count = (
            (None, 0, 0) if fits else self._find_cuts(rows)
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        if self._cuts is None:
            return self._by_group(rows).withColumn(name, row_number().over(self._whole))
        return self.with_sums(rows, {name: lit(1)}).withColumn(
            name, col(name).cast("int")
        )

    def with_sums(
        self,
        rows: DataFrame,
        running: Mapping[str, Column],
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums (including the current row) and group totals of non-null values."""
        totals = totals or {}

        def build_sums(window: WindowSpec) -> dict[str, Column]:
            running_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                **{
                    name: F.sum(value).over(running_frame)
                    for name, value in running.items()
                },
                **{
                    name: F.sum(value).over(full_frame)
                    for name, value in totals.items()
                },
            }

        if self._cuts is None:
            return self._by_group(rows).withColumns(build_sums(self._whole))

        sliced = materialize(self._sliced(rows))
        group_window = Window.partitionBy(*self._keys)
        preceding_slices = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_id = struct(*self._keys, _SLICE)
        slice_offsets = (
            sliced.filter(_IS_CUT)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    F.sum(value).alias(name)
                    for name, value in {**running, **totals}.items()
                )
            )
            .select(
                slice_id.alias("_slice_id"),
                struct(
                    *(
                        F.sum(name).over(preceding_slices).alias(name)
                        for name in running
                    ),
                    *(F.sum(name).over(group_window).alias(name) for name in totals),
                ).alias("_carried"),
            )
        )
        carry = col("_carried")
        return (
            self._by_slice(sliced)
            .withColumns(build_sums(self._within_slice))
            .join(broadcast(slice_offsets), slice_id == col("_slice_id"), "left")
            .withColumns({n: col(n) + coalesce(carry[n], lit(0)) for n in running})
            .withColumns({n: coalesce(carry[n], col(n)) for n in totals})
            .drop(_SLICE, _IS_CUT, "_slice_id", "_carried")
        )

    def with_neighbours(
        self,
        rows: DataFrame,
        max_offset: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add ``columns(window)``, which may lag or lead by up to ``max_offset`` rows."""
        if self._cuts is None:
            return self._by_group(rows).withColumns(columns(self._whole))

        def is_near_boundary(distance: int) -> Column:
            preceding = lag(_SLICE, distance).over(self._within_slice)
            following = lead(_SLICE, distance).over(self._within_slice)
            return col(_IS_CUT) & (preceding.isNull() | following.isNull())

        slice_cols = columns(self._within_slice)
        helper_cols = {
            "_on_seam": is_near_boundary(max_offset),
            "_seen_from_seam": is_near_boundary(2 * max_offset),
            "_in_slice": struct(
                *(value.alias(name) for name, value in slice_cols.items())
            ),
        }
        sliced = self._by_slice(self._sliced(rows))
        flagged = materialize(sliced.withColumns(helper_cols).drop(_SLICE, _IS_CUT))
        interior_df = flagged.withColumns(
            {name: col("_in_slice")[name] for name in slice_cols}
        )
        boundary_df = (
            flagged.filter("_seen_from_seam")
            .withColumns(columns(self._whole))
            .filter("_on_seam")
        )
        return (
            interior_df.filter(~col("_on_seam"))
            .unionByName(boundary_df)
            .drop(*helper_cols)
        )

    def _by_group(self, rows: DataFrame) -> DataFrame:
        return spread(rows, self._keys, self._count)

    def _by_slice(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice, using at least the configured number of shuffle partitions.

        Slices are large and would be unevenly distributed across fewer partitions.
        """
        shuffle_partitions = int(sliced.sparkSession.conf.get(SHUFFLE_SETTING))
        return spread(
            sliced, [*self._keys, _SLICE], self._count, least_tasks=shuffle_partitions
        )

    def _position(self) -> Column:
        return struct(
            *(term.alias(f"term{index}") for index, term in enumerate(self._order))
        )

    def _probes(self, rows: DataFrame, fraction: float) -> DataFrame:
        """Sample rows with a hash filter that Spark can push down towards the scan."""
        normalized_hash = xxhash64(*self._keys, self._order[-1]) / 2.0**64 + 0.5
        return rows.filter(normalized_hash <= fraction)

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int, int]:
        """Return sorted boundaries per skewed group, their maximum count and a row estimate."""
        rows_per_slice = group_rows(rows.sparkSession)
        stride = min(SAMPLES_PER_TASK, rows_per_slice)
        fraction = stride / rows_per_slice
        group_counts = self._probes(rows, fraction).groupBy(*self._keys).count()
        skewed_count = when(col("count") > stride, col("count"))
        total_samples, skewed_samples = group_counts.agg(
            F.sum("count"), F.sum(skewed_count)
        ).first()
        estimated_rows = (total_samples or 0) * rows_per_slice // stride
        if not skewed_samples:
            return None, 0, estimated_rows

        target_boundaries = skewed_samples // stride
        max_boundaries = min(target_boundaries, MAX_CUTS)
        downsample_ratio = min(1.0, MAX_CUTS / 2 / target_boundaries)
        sample_index = col("_before")
        boundaries = (
            self._probes(rows, fraction * downsample_ratio)
            .withColumn("_before", row_number().over(self._whole) - 1)
            .filter((sample_index > 0) & (sample_index % stride == 0))
            .select(struct(*self._keys).alias("_group"), self._position().alias("_cut"))
            .limit(max_boundaries)
            .groupBy("_group")
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        return materialize(boundaries), max_boundaries, estimated_rows

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice by binary search; rows of unsplit groups get slice 0."""
        same_group = struct(*self._keys) == col("_group")
        sliced = rows.join(broadcast(self._cuts), same_group, "left").withColumns(
            {"_position": self._position(), _IS_CUT: isnotnull("_cuts"), _SLICE: lit(0)}
        )
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = col(_SLICE) + 2**power
            past_boundary = get("_cuts", candidate - 1) <= col("_position")
            sliced = sliced.withColumn(
                _SLICE, when(past_boundary, candidate).otherwise(col(_SLICE))
            )
        # Block predicate pushdown: a filter on the slice would triple in size at every search step.
        return sliced.drop("_group", "_cuts", "_position").withColumn(
            _SLICE, pushdown_barrier(_SLICE)
        )


def distinct_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    size: SizeEstimate | None = None,
    dealt_by: Sequence[str] = (),
) -> tuple[DataFrame, GroupOrder]:
    """Return the deduplicated rows and their ``GroupOrder``.

    Deduplication and ordering share one shuffle unless a group is oversized. Set ``dealt_by`` to
    partition by a subset of the keys so that later steps can reuse that shuffle. To leave headroom
    for those steps, both then also share one sort, which requires ``order`` to be column names.
    """
    size = size or estimate_size(rows, keys)
    sort_cols = [*keys, *order] if dealt_by else []
    deduplicated = distinct_by_group(rows, dealt_by or keys, size, sort_cols)
    return deduplicated, GroupOrder(
        deduplicated, keys, order, known_to_fit=not size.oversized
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group; see ``GroupOrder`` for the arguments."""
    return GroupOrder(rows, keys, order).numbered(rows, name)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], orders: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Add a row number column for each named ordering."""
    numbered = rows
    for name, order in orders.items():
        numbered = GroupOrder(rows, keys, order).numbered(numbered, name)
    return numbered
