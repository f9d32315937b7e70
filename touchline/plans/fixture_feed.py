"""Apply the fixture change feed in batch or streaming mode."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, lit, struct, when

from touchline.form.matches import SCORE_COLUMNS
from touchline.form.schedule import (
    SCHEDULE_TABLE,
    aggregate_schedule_totals,
    split_valid_schedules,
)
from touchline.operators.ordered import distinct_in_order
from touchline.operators.top import top_n
from touchline.session import run_concurrently
from touchline.sources.scratch import staged
from touchline.sources.tables import TEAM, TEAM_MATCH_DATA
from touchline.sources.warehouse import KeyedTable, Warehouse

FIXTURE_KEYS = list(TEAM_MATCH_DATA.key)

_TRACKED_COLUMNS = ("kickoff", "is_result", *SCORE_COLUMNS)


def as_versions(df: DataFrame) -> DataFrame:
    """Project fixtures or updates to a common schema; original rows get a null ``update_id``."""
    update_id = (
        col("update_id") if "update_id" in df.columns else lit(None).cast("bigint")
    )
    return df.select(*TEAM_MATCH_DATA.columns, update_id.alias("update_id"))


def version_order() -> list[Column]:
    """Return sort keys, oldest first. On ties, updates sort by id and the original row is last."""
    return [col("updated_at"), isnull("update_id"), col("update_id")]


def all_versions(fixtures: DataFrame, updates: DataFrame) -> DataFrame:
    return as_versions(fixtures).unionByName(as_versions(updates))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each fixture's latest version, regardless of duplicates or arrival order."""
    return top_n(versions, FIXTURE_KEYS, [term.desc() for term in version_order()], 1)


def fixture_table(warehouse: Warehouse, fixtures: DataFrame) -> KeyedTable:
    """Return the fixture table, initialized from ``fixtures`` if it does not exist."""
    table = warehouse.keyed_table(TEAM_MATCH_DATA.name, FIXTURE_KEYS, found_by=TEAM)
    return table.start_from(as_versions(fixtures).distinct())


def apply_updates(table: KeyedTable, updates: DataFrame) -> None:
    table.rewrite(
        updates, lambda existing: latest_versions(all_versions(existing, updates))
    )


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each merged fixture as ``inserted``, ``updated`` or ``kept``."""
    before = as_versions(before)
    after = as_versions(after)
    previous = before.select(*FIXTURE_KEYS, struct("update_id").alias("earlier"))
    action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier.update_id").eqNullSafe(col("update_id")), "kept")
        .otherwise("updated")
    )
    # Most rows are originals and need no comparison, so join only the rows from the feed.
    from_feed = after.filter(isnotnull("update_id")).join(
        previous, FIXTURE_KEYS, "left"
    )
    originals = after.filter(isnull("update_id")).withColumn(
        "merge_action", lit("kept")
    )
    labelled = originals.unionByName(
        from_feed.withColumn("merge_action", action).drop("earlier")
    )
    return labelled.drop("update_id")


def version_history(fixtures: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fixture's kickoff and score, with validity periods."""

    def build_change_flag(window: WindowSpec) -> dict[str, Column]:
        state = struct(*_TRACKED_COLUMNS)
        return {"changed": ~lag(state).over(window).eqNullSafe(state)}

    versions = all_versions(fixtures, updates)
    versions = versions.select(
        *FIXTURE_KEYS, *_TRACKED_COLUMNS, "updated_at", "update_id"
    )
    versions, ordering = distinct_in_order(versions, FIXTURE_KEYS, version_order())
    changes = ordering.with_neighbours(versions, 1, build_change_flag).filter("changed")
    periods = ordering.with_neighbours(
        changes, 1, lambda window: {"valid_to": lead("updated_at").over(window)}
    )
    return ordering.numbered(periods, "version_no").select(
        *FIXTURE_KEYS,
        "version_no",
        *_TRACKED_COLUMNS,
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


class StoredSchedules:
    """The schedule table and its rejects table, updated incrementally by team."""

    def __init__(self, warehouse: Warehouse, fixtures: DataFrame, form: DataFrame):
        """Initialize the tables by rating all ``fixtures``, unless both already exist."""
        self._form = form
        self.rated = warehouse.keyed_table(SCHEDULE_TABLE, TEAM, found_by=["league"])
        self.rejected = warehouse.keyed_table(f"{SCHEDULE_TABLE}_rejects", TEAM)
        if not (self.rated.exists() and self.rejected.exists()):
            with staged(aggregate_schedule_totals(fixtures, form)) as totals:
                valid_df, rejected_df = split_valid_schedules(totals)
                run_concurrently(
                    warehouse.spark,
                    lambda: self.rated.start_from(valid_df),
                    lambda: self.rejected.start_from(rejected_df),
                )

    def refresh(self, teams: DataFrame, team_fixtures: DataFrame) -> None:
        """Insert, update or delete the rows for ``teams`` without recomputing other teams."""
        with staged(aggregate_schedule_totals(team_fixtures, self._form)) as totals:
            valid_df, rejected_df = split_valid_schedules(totals)
            run_concurrently(
                self.rated.spark,
                lambda: self.rated.replace_groups(teams, valid_df),
                lambda: self.rejected.replace_groups(teams, rejected_df),
            )


def with_changed_flag(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flag schedules that are new or whose opponents differ in content or order."""
    previous = before.select(*TEAM, col("opponents").alias("earlier"))
    is_changed = ~col("earlier").eqNullSafe(col("opponents"))
    return after.join(previous, TEAM, "left").select(
        *after.columns, is_changed.alias("changed")
    )
