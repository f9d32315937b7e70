"""Build the raw tables from the latest crawled pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from touchline.form.players import IDENTITY_COLUMNS, as_recent_matches
from touchline.functions.football import expected_total
from touchline.ingest.pages import get_latest_pages
from touchline.ingest.payloads import (
    FIXTURES,
    MATCH_LOG,
    PLAYERS,
    ROSTER,
    TEAM_HISTORY,
    Payload,
    validate_payloads,
    explode_valid_records,
)
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize
from touchline.sources.screened import Screened
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import (
    PLAYER_MATCHES,
    SEASON_PLAYERS,
    TEAM,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
)

ROSTER_COLUMNS = [
    *TEAM,
    "player_id",
    "player_name",
    "goals",
    "assists",
    "xg",
    "xa",
    "xtotal",
]


def get_distinct_teams(history: DataFrame) -> DataFrame:
    return history.select(TEAM).distinct()


def extract_player_rows(validated: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract season totals from validated player payloads, with their source ``fetch_id``."""
    records = explode_valid_records(
        validated.withColumn("league", site.league()), PLAYERS
    )
    return records.select("fetch_id", *SEASON_PLAYERS.columns)


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNotNull()).select(
        "url", "script_index", "reason"
    )


def with_league(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the league that contains both teams of each match, or null if none or several do."""
    join_keys = ["h_team", "a_team"]
    leagues = (
        lookup(
            logs.select(join_keys).distinct(),
            teams.toDF("league", "h_team"),
            ["h_team"],
        )
        .join(teams.toDF("league", "a_team"), ["league", "a_team"], "left_semi")
        .groupBy(join_keys)
        .agg(when(count("*") == 1, F.max("league")).alias("league"))
    )
    return lookup(logs, leagues, join_keys, "left")


class Crawl:
    """Decodes the given payloads in one pass over the archive and exposes them as tables.

    Each payload is loaded in full or rejected, with no fallback to an older fetch. Rejects are
    reported as ``(url, script_index, reason)``. Player pages are by far the most numerous, so
    decoding them is deferred until ``recent_matches`` determines which are required.
    """

    def __init__(
        self, fetches: DataFrame, payloads: Sequence[Payload], site: Site = DEFAULT_SITE
    ):
        self.site, self._fetches = site, fetches
        self._payloads = {payload.name for payload in payloads}
        validated = validate_payloads(
            get_latest_pages(fetches), payloads, site.with_any_team_name()
        )
        self._checked = materialize(validated)

    def players(self) -> Screened:
        validated = self._of(PLAYERS)
        rows = extract_player_rows(validated, self.site).drop("fetch_id")
        return Screened(rows, get_rejected_payloads(validated))

    def team_history(self) -> Screened:
        validated = self._of(TEAM_HISTORY).withColumn("league", self.site.league())
        rows = explode_valid_records(validated, TEAM_HISTORY).withColumnsRenamed(
            {"listed_under": "team", "seq": "match_seq"}
        )
        return Screened(
            rows.select(TEAM_PAST_MATCHES.columns), get_rejected_payloads(validated)
        )

    def teams(self) -> DataFrame:
        """Return the distinct teams that have a match history."""
        return get_distinct_teams(self.team_history().rows)

    def fixtures(self, teams: DataFrame) -> Screened:
        pages = _join_entity_pages(
            teams, self.site.team_url("team"), self._of(FIXTURES), FIXTURES
        )
        rows = explode_valid_records(pages.rows, FIXTURES).withColumnRenamed(
            "seq", "fixture_seq"
        )
        return Screened(rows.select(TEAM_MATCH_DATA.columns), pages.rejects)

    def rosters(self, teams: DataFrame) -> Screened:
        """Return team rosters. The ``fields`` map has every field in a roster's first record."""
        pages = _join_entity_pages(
            teams, self.site.team_url("team"), self._of(ROSTER), ROSTER
        )
        rows = explode_valid_records(pages.rows, ROSTER).withColumn(
            "xtotal", expected_total()
        )
        return Screened(rows.select(*ROSTER_COLUMNS, "fields"), pages.rejects)

    def match_logs(self) -> Screened:
        """Return the full match log from every player page, shortlisted or not."""
        validated = self._of(MATCH_LOG).withColumn("player_id", self.site.player_id())
        entries = explode_valid_records(validated, MATCH_LOG).withColumnRenamed(
            "seq", "match_seq"
        )
        rows = with_league(entries, self.teams()).select(
            *PLAYER_MATCHES.columns, "updated_at"
        )
        return Screened(rows, get_rejected_payloads(validated))

    def recent_matches(self, shortlist: DataFrame, num_matches: int) -> Screened:
        """Decode only the first ``num_matches`` log entries of each shortlisted player's page."""
        payload = MATCH_LOG.first(num_matches)
        url = self.site.player_url("player_id")
        latest_pages = get_latest_pages(self._fetches).filter(
            self.site.is_kind(payload.kind)
        )
        required_pages = latest_pages.join(
            shortlist.select(url.alias("url")), "url", "left_semi"
        )
        validated = materialize(validate_payloads(required_pages, [payload], self.site))
        pages = _join_entity_pages(
            shortlist.select(IDENTITY_COLUMNS), url, validated, payload
        )
        rows = explode_valid_records(pages.rows, payload).withColumnRenamed(
            "seq", "match_seq"
        )
        return Screened(as_recent_matches(rows, num_matches), pages.rejects)

    def _of(self, payload: Payload) -> DataFrame:
        if payload.name not in self._payloads:
            raise ValueError(
                f"this crawl wasn't asked to decode the payload {payload.name}"
            )
        return self._checked.filter(col("payload_name") == payload.name)


def _join_entity_pages(
    entities: DataFrame, url: Column, validated: DataFrame, payload: Payload
) -> Screened:
    """Join teams or players to their page payloads, reporting missing or invalid pages as rejects."""
    entity_urls = entities.withColumn("url", url)
    reason = when(col("fetch_id").isNull(), "missing_page").otherwise(col("reason"))
    page_status = entity_urls.select("url").distinct().join(validated, "url", "left")
    page_status = page_status.withColumns(
        {"script_index": lit(payload.script_index), "reason": reason}
    )
    return Screened(
        entity_urls.join(validated, "url"), get_rejected_payloads(page_status)
    )
