"""Job entry points that write several tables under ``output`` or update existing ones.

Every job is safe to interrupt and rerun. Passing the interrupted run's ``run_id`` also skips the
tables that it had completed.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.defaults import CRAWL_AS_OF, TABLES_AS_OF
from touchline.form import players
from touchline.form.schedule import SCHEDULE_TABLE
from touchline.form.season import Season
from touchline.ingest.crawl import ROSTER_COLUMNS, Crawl
from touchline.ingest.payloads import PLAYERS, ROSTER, TEAM_HISTORY
from touchline.operators.joins import filter_to_groups
from touchline.plans import (
    archive,
    fixture_feed,
    in_database,
    ingestion,
    recrawl,
    reporting,
    transformation,
)
from touchline.plans.run import Run
from touchline.reports import picks
from touchline.session import run_concurrently
from touchline.sources.database import Database, DatabaseTables
from touchline.sources.scratch import staged
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import (
    PLAYER,
    SEASON_PLAYERS,
    SITE_PAGES,
    TEAM,
    TEAM_PAST_MATCHES,
    TEAM_ROSTERS,
    Source,
)
from touchline.sources.warehouse import Warehouse


def run_ingestion(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Build the four raw tables from the crawl archive.

    The archive is decoded once for all tables. Returns the number of rows and of players or teams
    written per table and league, which is the quickest way to spot a missing league.
    """
    run = Run(spark, output, run_id)
    ingestion.store_raw_tables(run, SITE_PAGES.read(spark, data_dir), site, strict)
    return ingestion.raw_table_summary(run)


def run_transformation(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    as_of: datetime = TABLES_AS_OF,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Build the team form, schedule and player form tables from the raw tables.

    Returns the row count and the main score's null count and sum per table and league, for
    comparison with the previous run.
    """
    run = Run(spark, output, run_id)
    transformation.store_form_tables(run, Season(spark, data_dir, as_of), strict)
    return transformation.form_table_summary(run)


def run_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Write the four main reports from the form tables and season totals stored in ``folder``.

    Form is not recomputed, so no match table is needed and corrections to a stored table appear in
    the next run. Returns the rank, player or team, and score of every report row.
    """
    run = Run(spark, output, run_id)
    reporting.store_main_reports(run, Warehouse(spark, folder))
    return reporting.report_summary(run)


def refresh_pages_to_picks(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    as_of: datetime = CRAWL_AS_OF,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run ingestion, transformation and the four main reports end to end.

    Schedule this job after every crawl. The reports are computed from the stored tables, so they
    are always consistent with them. Returns ``fixture_picks``.
    """
    run = Run(spark, output, run_id)
    ingestion.store_raw_tables(run, SITE_PAGES.read(spark, data_dir), site, strict)
    transformation.store_form_tables(run, Season(spark, run.warehouse, as_of), strict)
    reporting.store_main_reports(run, run.warehouse)
    return run.read("fixture_picks")


def squad_update_from_pages(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    as_of: datetime = CRAWL_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Build the squad report and its related tables directly from a crawl.

    Uses rosters, weighted form and venue schedules, so it does not depend on any table from the
    main refresh. Returns ``squad_picks``.
    """
    run = Run(spark, output, run_id)
    reporting.store_squad_reports(run, SITE_PAGES.read(spark, data_dir), site, as_of)
    return run.read("squad_picks")


def export_form_to_database(
    spark: SparkSession,
    data_dir: Source,
    *,
    database: Database | None = None,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Export the three form tables to a SQL database, for dashboards that can't read Parquet.

    Returns the schedule table as read back from the database. If neither ``database`` nor the
    session specifies one, a local session falls back to an embedded database.
    """
    database = database or Database.of_session(spark)
    run = Run(spark)
    transformation.store_form_tables(run, Season(spark, data_dir, as_of))
    for name in transformation.FORM_TABLES:
        database.replace(name, run.read(name))
    partition_col, array_cols = in_database.LAYOUTS[SCHEDULE_TABLE]
    return database.read(spark, SCHEDULE_TABLE, array_cols, partition_col)


def refresh_through_database(
    spark: SparkSession,
    data_dir: Source,
    *,
    database: Database | None = None,
    stage: Literal["ingestion", "transformation", "both"] = "both",
    site: Site = DEFAULT_SITE,
    as_of: datetime = CRAWL_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run ingestion, transformation or both with a SQL database as the only storage backend.

    The transformation reads only from the database. Rejected pages and teams are written there
    too. Returns counts and sums per table and league, as read back from the database.
    """
    if stage not in ("ingestion", "transformation", "both"):
        raise ValueError(
            f"stage must be ingestion, transformation or both, not {stage!r}"
        )
    tables = DatabaseTables(
        spark, database or Database.of_session(spark), in_database.LAYOUTS
    )
    run = Run(spark, tables)
    if stage != "transformation":
        ingestion.store_raw_tables(run, SITE_PAGES.read(spark, data_dir), site, strict)
    if stage != "ingestion":
        transformation.store_form_tables(run, Season(spark, tables, as_of), strict)
    return in_database.summary(tables)


def upsert_fixtures(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Upsert a batch of fixture updates into the fixture table.

    An update applies only if it is newer than the stored row, so stale or duplicate updates are
    ignored. Returns the full table with each row's ``merge_action``.
    """
    season = Season(spark, data_dir)
    table = fixture_feed.fixture_table(Warehouse(spark, output), season.fixtures())
    before = table.read()
    fixture_feed.apply_updates(table, season.fixture_updates())
    return fixture_feed.merge_actions(before, table.read())


def fixture_versions(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each fixture's kickoff and score.

    Each version is one row with ``valid_from`` and ``valid_to``, which supports point-in-time
    queries. Updates that change neither kickoff nor score do not create a version.
    """
    season = Season(spark, data_dir)
    history = fixture_feed.version_history(season.fixtures(), season.fixture_updates())
    return Warehouse(spark, output).table("fixture_versions").replace(history)


def refresh_schedule_strength(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Recompute schedule strength only for teams with updates in the fixture feed.

    This is much cheaper than a full transformation when few teams are affected. The stored team
    form is reused so that old and new rows stay comparable. Returns the full schedule table, where
    ``changed`` flags the teams whose upcoming opponents have changed.
    """
    season = Season(spark, data_dir)
    fixtures = season.fixtures()
    updates = season.fixture_updates()
    warehouse = Warehouse(spark, output)
    form_table = warehouse.table("team_form")
    form = (
        form_table.read()
        if form_table.exists()
        else form_table.replace(season.team_form())
    )
    schedules = fixture_feed.StoredSchedules(warehouse, fixtures, form)
    before = schedules.rated.read()

    affected_teams = updates.select(TEAM)
    versions = filter_to_groups(
        fixture_feed.all_versions(fixtures, updates), affected_teams
    )
    with staged(
        fixture_feed.latest_versions(versions).filter(~col("is_result"))
    ) as unplayed:
        schedules.refresh(affected_teams, unplayed)
    return fixture_feed.with_changed_flag(before, schedules.rated.read())


def merge_crawled_players(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Upsert season totals from a crawl that may cover only some leagues.

    The ``player`` table is initialized from ``season_players``. Unlike ``ingest_players``, this
    never deletes players, so a rejected page leaves its league unchanged. Returns the full table
    with each row's ``merge_action``.
    """
    warehouse = Warehouse(spark, output)
    initial_df = SEASON_PLAYERS.distinct(Season(spark, data_dir).season_players())
    table, crawled = run_concurrently(
        spark,
        lambda: warehouse.keyed_table("player", PLAYER).start_from(initial_df),
        lambda: Crawl(SITE_PAGES.read(spark, data_dir), [PLAYERS], site).players(),
    )
    warehouse.table("player_rejects").replace(crawled.rejects)
    return recrawl.merge_players(table, crawled.rows)


def replace_crawled_history(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Replace the match history of each league for which the crawl has newer data.

    Matches in a history are identified only by position, so old and new rows are never mixed
    within a league. Returns the full table with each row's ``origin``.
    """
    warehouse = Warehouse(spark, output)
    history = TEAM_PAST_MATCHES.distinct(Season(spark, data_dir).history())
    initial_df = recrawl.with_origin(history, "stored")
    table, crawled = run_concurrently(
        spark,
        lambda: warehouse.keyed_table(TEAM_PAST_MATCHES.name, ["league"]).start_from(
            initial_df
        ),
        lambda: Crawl(
            SITE_PAGES.read(spark, data_dir), [TEAM_HISTORY], site
        ).team_history(),
    )
    warehouse.table(f"{TEAM_PAST_MATCHES.name}_rejects").replace(crawled.rejects)
    recrawl.replace_fresher_leagues(table, recrawl.with_origin(crawled.rows, "crawl"))
    return recrawl.with_origin(table.read(), "stored")


def refresh_rosters_to_squad(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    as_of: datetime = TABLES_AS_OF,
    report_only: bool = False,
) -> DataFrame:
    """Replace the crawled teams' rosters and build the squad report from the stored rosters.

    A team whose page is missing, rejected or empty keeps its roster. With ``report_only``, no pages
    are read and ``output`` must contain ``team_rosters`` from this job or an ingestion run. Each
    pick includes its roster row's ``origin`` and ``season_xtotal``.
    """
    season = Season(spark, data_dir, as_of)
    warehouse = Warehouse(spark, output)
    table = warehouse.keyed_table(TEAM_ROSTERS.name, TEAM)
    if not report_only:
        if not table.exists():
            initial_df = players.with_roster_totals(season.rosters()).select(
                ROSTER_COLUMNS
            )
            table.start_from(recrawl.with_origin(initial_df.distinct(), "stored"))
        crawl = Crawl(SITE_PAGES.read(spark, data_dir), [TEAM_HISTORY, ROSTER], site)
        valid_df, rejected_df = crawl.rosters(crawl.teams()).after(crawl.team_history())
        warehouse.table(f"{TEAM_ROSTERS.name}_rejects").replace(rejected_df)
        table.upsert(recrawl.with_origin(valid_df, "crawl"))

    rosters = recrawl.with_origin(table.read(), "crawl")
    form = season.roster_player_form(shortlist=players.roster_shortlist(rosters))
    report = picks.squad_picks(season.venue_schedules(), form)
    roster_details = TEAM_ROSTERS.narrow(
        rosters, "origin", col("xtotal").alias("season_xtotal")
    )
    return report.join(roster_details, list(TEAM_ROSTERS.key))


def player_total_changes(
    spark: SparkSession, data_dir: Source, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute each player's stat deltas between consecutive fetches of a league page.

    The site publishes only running totals, so the deltas reflect both new matches and silent
    corrections. Invalid fetches are skipped and unchanged players are omitted.
    """
    return recrawl.total_changes(SITE_PAGES.read(spark, data_dir), site)


def archive_player_matches(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Archive the deduplicated match logs with parsed dates, partitioned by season.

    A single-season query then reads only that partition, and ``seasons`` limits which partitions
    are overwritten. Returns a summary of the archive by season and league.
    """
    table = Warehouse(spark, output).table("player_match_archive")
    archive.write_archive(table, Season(spark, data_dir).logs(), seasons)
    return archive.archive_summary(archive.read_archive(table))
