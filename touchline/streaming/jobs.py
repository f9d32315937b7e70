"""Jobs that each run one stream over the files available in ``data_dir`` and return its table.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new files.
To keep a stream running instead, call its ``start_*_stream`` function with a ``StreamSink`` that
has a trigger interval.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import TABLES_AS_OF
from touchline.form.season import Season
from touchline.sources.scratch import staged
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import (
    FIXTURE_UPDATES,
    PLAYER_MATCHES,
    SITE_PAGES,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
)
from touchline.sources.warehouse import Warehouse
from touchline.streaming import crawl, fixtures, form, results
from touchline.streaming.sink import StreamSink


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE
) -> DataFrame:
    """Maintain ``live_player`` from league pages as the crawler saves them.

    A league is updated only from a newer valid page, so an invalid page leaves its players
    unchanged.
    """
    warehouse = Warehouse(spark, output)
    fetches = SITE_PAGES.stream(spark, data_dir)
    crawl.start_players_stream(fetches, StreamSink(warehouse), site).awaitTermination()
    return warehouse.table(crawl.PLAYERS_TABLE).read()


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE
) -> DataFrame:
    """Maintain ``crawl_health``: fetch counts by outcome and total bytes, per hour and page kind.

    A rise in throttled fetches means the crawl rate should be reduced.
    """
    warehouse = Warehouse(spark, output)
    fetches = SITE_PAGES.stream(spark, data_dir)
    crawl.start_health_stream(fetches, StreamSink(warehouse), site).awaitTermination()
    return warehouse.table(crawl.CRAWL_HEALTH_TABLE).read()


def stream_crawl_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain ``crawl_outages``: the intervals of failed fetches for each URL.

    Failures at most 30 minutes apart form one outage, so a late failure can merge two outages.
    """
    warehouse = Warehouse(spark, output)
    crawl.start_outages_stream(
        SITE_PAGES.stream(spark, data_dir), StreamSink(warehouse)
    ).awaitTermination()
    return warehouse.table(crawl.CRAWL_OUTAGES_TABLE).read()


def stream_team_form(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain ``live_team_form`` as completed matches arrive.

    Once all input is processed, it equals ``team_form`` over the same rows.
    """
    warehouse = Warehouse(spark, output)
    history = TEAM_PAST_MATCHES.stream(spark, data_dir)
    form.start_team_form_stream(history, StreamSink(warehouse)).awaitTermination()
    return warehouse.table(form.TEAM_FORM_TABLE).read()


def stream_player_form(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain ``live_player_form`` as player appearances arrive.

    It covers all players, not just a shortlist, and selects their latest matches by date rather
    than by position in the log.
    """
    warehouse = Warehouse(spark, output)
    match_logs = PLAYER_MATCHES.stream(spark, data_dir)
    form.start_player_form_stream(match_logs, StreamSink(warehouse)).awaitTermination()
    return warehouse.table(form.PLAYER_FORM_TABLE).read()


def stream_fixture_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain ``team_match_data`` from the fixture change feed.

    Each row carries the ``update_id`` that produced it, or null if it has never been updated.
    """
    warehouse = Warehouse(spark, output)
    season = Season(spark, data_dir)
    updates = FIXTURE_UPDATES.stream(spark, data_dir)
    fixtures.start_fixtures_stream(
        updates, season.fixtures(), StreamSink(warehouse)
    ).awaitTermination()
    return warehouse.table(TEAM_MATCH_DATA.name).read()


def stream_live_picks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Maintain ``live_picks``, the main report, from the fixture change feed.

    A result or a postponement changes which teams have the easiest remaining schedule well before
    the next crawl would show it.
    """
    warehouse = Warehouse(spark, output)
    season = Season(spark, data_dir, as_of)
    updates = FIXTURE_UPDATES.stream(spark, data_dir)
    fixtures.start_picks_stream(
        updates,
        season.fixtures(),
        season.team_form(),
        season.player_form(),
        StreamSink(warehouse),
    ).awaitTermination()
    return warehouse.table(fixtures.LIVE_PICKS_TABLE).read()


def stream_result_confirmation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain ``result_confirmations``: each home result reconciled against the away team's feed.

    A result is ``confirmed``, ``disputed`` or ``unconfirmed``, and a late report can still change
    the verdict.
    """
    warehouse = Warehouse(spark, output)
    updates = FIXTURE_UPDATES.stream(spark, data_dir)
    results.start_confirmations_stream(
        updates, StreamSink(warehouse)
    ).awaitTermination()
    return warehouse.table(results.CONFIRMATIONS_TABLE).read().drop("match")


def stream_result_surprises(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append to ``result_surprises`` each result whose xG deviates from the team's average.

    The threshold is one expected goal in either direction. Each alert is written once and never
    retracted.
    """
    warehouse = Warehouse(spark, output)
    updates = FIXTURE_UPDATES.stream(spark, data_dir)
    with staged(Season(spark, data_dir).team_form()) as team_form:
        results.start_surprises_stream(
            updates, team_form, StreamSink(warehouse)
        ).awaitTermination()
    return results.read_surprises(warehouse)
