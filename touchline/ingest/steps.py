"""Individual ingestion steps, each run over a full table, for tracing row lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from touchline.defaults import TABLES_AS_OF
from touchline.form.matches import parse_scores
from touchline.form.players import REGULAR_GAMES_THRESHOLD, season_shortlist
from touchline.form.season import Season
from touchline.functions.dates import as_timestamp_ntz
from touchline.functions.text import kickoff_time, malformed_fields
from touchline.ingest import crawl, pages
from touchline.ingest.frontier import get_required_pages
from touchline.ingest.payloads import (
    FIXTURES,
    PLAYERS,
    TEAM_HISTORY,
    validate_payloads,
    explode_valid_records,
)
from touchline.operators.joins import lookup
from touchline.sources.screened import raise_on_rejects
from touchline.sources.tables import (
    SEASON_PLAYERS,
    SITE_PAGES,
    TEAM_MATCH_DATA,
    TEAM_ROSTERS,
    Source,
)


def scan_pages(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return every archived fetch with its page kind and the size and digest of its HTML."""
    return pages.page_digests(SITE_PAGES.read(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the distinct teams with a stored history, whose pages the next crawl will need."""
    return crawl.get_distinct_teams(Season(spark, data_dir).history())


def entity_urls(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the page URL of every stored team and shortlisted player."""
    shortlist = Season(spark, data_dir).season_shortlist()
    return get_required_pages(distinct_teams(spark, data_dir), shortlist)


def entity_pages(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Left-join every crawled team and shortlisted player to its latest successful fetch."""
    fetches = SITE_PAGES.read(spark, data_dir)
    league_crawl = crawl.Crawl(fetches, [TEAM_HISTORY, PLAYERS])
    required_pages = get_required_pages(
        league_crawl.teams(), season_shortlist(league_crawl.players().rows)
    )
    latest_pages = pages.get_latest_pages(fetches).select(
        "url", "fetch_id", "fetched_at"
    )
    return lookup(required_pages, latest_pages, ["url"], "left")


def flatten_nested(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flatten the nested fixtures of every valid team page, whether or not it is linked."""
    validated_df = validate_payloads(
        pages.get_latest_pages(SITE_PAGES.read(spark, data_dir)), [FIXTURES]
    )
    records = explode_valid_records(validated_df, FIXTURES).withColumnRenamed(
        "seq", "fixture_seq"
    )
    return records.select(
        "url", "fixture_seq", *(field.column for field in FIXTURES.fields)
    )


def cast_metrics(
    spark: SparkSession, data_dir: Source, *, strict: bool = False
) -> DataFrame:
    """Cast fixture scores from strings to numbers, listing malformed fields in ``bad_fields``.

    In strict mode, raise an error if any score is malformed.
    """
    fixtures = Season(spark, data_dir).fixtures()
    scores = parse_scores()
    parsed_columns = scores | {"bad_fields": malformed_fields(scores)}
    parsed_df = TEAM_MATCH_DATA.distinct(
        fixtures.withColumns(parsed_columns), *parsed_columns
    )
    if strict:
        raise_on_rejects(
            parsed_df.filter(size("bad_fields") > 0).drop(*scores),
            "fixtures have malformed scores",
        )
    return parsed_df


def match_timestamps(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each fixture's raw kickoff string and, if valid, its parsed timestamp."""
    kickoff_at = kickoff_time("kickoff").alias("kickoff_at")
    return TEAM_MATCH_DATA.distinct(
        Season(spark, data_dir).fixtures(), "kickoff", kickoff_at
    )


def stamp_rows(
    spark: SparkSession, data_dir: Source, *, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Add a load timestamp to the rosters, which have none in the source."""
    rosters = TEAM_ROSTERS.distinct(Season(spark, data_dir).rosters())
    return rosters.withColumn("updated_at", as_timestamp_ntz(as_of))


def project_columns(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Select the id, name and team of every player."""
    players = Season(spark, data_dir).season_players()
    return SEASON_PLAYERS.distinct(
        players, "player_name", col("team_title").alias("team")
    )


def union_batches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Union stored fixtures and feed updates by column name, keeping duplicates."""
    season = Season(spark, data_dir)
    return season.fixtures().unionByName(
        season.fixture_updates(), allowMissingColumns=True
    )


def read_table(
    spark: SparkSession, data_dir: Source, *, games: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Read stored season totals above the ``games`` threshold using a parameterised query."""
    query = "SELECT * FROM {players} WHERE games > :games"
    return spark.sql(
        query, {"games": games}, players=Season(spark, data_dir).season_players()
    )
