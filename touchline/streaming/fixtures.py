"""Streams that apply the fixture change feed to the fixture and picks tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.fixture_feed import (
    StoredSchedules,
    apply_updates,
    as_versions,
    fixture_table,
)
from touchline.reports.picks import join_opponents, fixture_picks, rank_picks
from touchline.reports.teams import PICK_TEAMS_LIMIT, get_easiest_schedules
from touchline.session import run_concurrently
from touchline.sources.scratch import staged
from touchline.sources.tables import TEAM, TEAM_MATCH_DATA
from touchline.sources.warehouse import Warehouse
from touchline.streaming.sink import StreamSink

LIVE_PICKS_TABLE = "live_picks"


def start_fixtures_stream(
    updates: DataFrame, fixtures: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Upsert the latest version of each fixture into a table initialised from ``fixtures``."""
    table = fixture_table(sink.warehouse, fixtures)
    return sink.for_each_batch(
        as_versions(updates),
        TEAM_MATCH_DATA.name,
        lambda batch, _: apply_updates(table, batch),
    )


def start_picks_stream(
    updates: DataFrame,
    fixtures: DataFrame,
    team_form: DataFrame,
    player_form: DataFrame,
    sink: StreamSink,
    team_limit: int = PICK_TEAMS_LIMIT,
) -> StreamingQuery:
    """Incrementally update the picks report, using a form snapshot from the stream's first run.

    Each batch recomputes the schedules of the affected teams and the picks for their leagues.
    """
    state_warehouse = Warehouse(
        sink.warehouse.spark, f"{sink.warehouse.root}/{LIVE_PICKS_TABLE}_state"
    )

    def init_schedules() -> StoredSchedules:
        team_form_table = state_warehouse.keyed_table("team_form", TEAM).start_from(
            team_form
        )
        return StoredSchedules(state_warehouse, fixtures, team_form_table.read())

    stored_fixtures, player_form_table, schedules = run_concurrently(
        state_warehouse.spark,
        lambda: fixture_table(state_warehouse, fixtures),
        lambda: state_warehouse.keyed_table("player_form", ["league"]).start_from(
            player_form
        ),
        init_schedules,
    )
    picks_table = sink.warehouse.keyed_table(LIVE_PICKS_TABLE, ["league"])
    if not picks_table.exists():
        picks_table.start_from(
            fixture_picks(schedules.rated.read(), player_form_table.read(), team_limit)
        )

    def process_batch(batch: DataFrame, _: str) -> None:
        apply_updates(stored_fixtures, batch)
        affected_teams = batch.select(TEAM)
        schedules.refresh(affected_teams, stored_fixtures.read_groups(affected_teams))
        leagues = batch.select("league").distinct()
        easiest_schedules = get_easiest_schedules(
            schedules.rated.read_groups(leagues), team_limit
        )
        with staged(
            join_opponents(player_form_table.read_buckets(leagues), easiest_schedules)
        ) as picks:
            picks_table.replace_groups(leagues, rank_picks(picks))

    return sink.for_each_batch(as_versions(updates), LIVE_PICKS_TABLE, process_batch)
