"""Access to a season's raw tables and the form tables derived from them with default settings."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.defaults import TABLES_AS_OF
from touchline.form import matches, players, schedule, teams
from touchline.operators.copies import repartition_for_dedup
from touchline.sources import tables
from touchline.sources.screened import Screened


@dataclass(frozen=True)
class Season:
    """Read-only view of ``data_dir``, either a directory of raw tables or an ingestion store."""

    spark: SparkSession
    data_dir: tables.Source
    as_of: datetime = TABLES_AS_OF

    @property
    def is_ingested(self) -> bool:
        return isinstance(self.data_dir, tables.Store)

    def season_players(self) -> DataFrame:
        return tables.SEASON_PLAYERS.read(self.spark, self.data_dir)

    def rosters(self) -> DataFrame:
        return tables.TEAM_ROSTERS.read(self.spark, self.data_dir)

    def logs(self) -> DataFrame:
        return tables.PLAYER_MATCHES.read(self.spark, self.data_dir)

    def log_heads(self, num_matches: int) -> DataFrame:
        """Return logs with at least the latest ``num_matches`` entries per shortlisted player."""
        if not self.is_ingested:
            return self.logs()
        recent_table = self.data_dir.table(tables.RECENT_MATCHES_TABLE)
        if (
            recent_table.exists()
            and recent_table.read()
            .filter(col("number_of_matches") < num_matches)
            .isEmpty()
        ):
            return recent_table.read()
        return self.logs()

    def logs_since(self, start_date: date) -> DataFrame:
        return self.logs().filter(col("match_date") >= start_date.isoformat())

    def history(self) -> DataFrame:
        return tables.TEAM_PAST_MATCHES.read(self.spark, self.data_dir)

    def fixtures(self) -> DataFrame:
        return tables.TEAM_MATCH_DATA.read(self.spark, self.data_dir)

    def fixture_updates(self) -> DataFrame:
        return tables.FIXTURE_UPDATES.read(self.spark, self.data_dir)

    def match_dates(self) -> DataFrame:
        return tables.TEAM_MATCH_DATES.read(self.spark, self.data_dir)

    def spells(self) -> DataFrame:
        return tables.PLAYER_SPELLS.read(self.spark, self.data_dir)

    def check_form_inputs(self) -> None:
        """Validate the input schemas of the three form tables, raising on a mismatch."""
        for table in (
            tables.TEAM_PAST_MATCHES,
            tables.TEAM_MATCH_DATA,
            tables.SEASON_PLAYERS,
        ):
            table.check(self.spark, self.data_dir)
        if self.is_ingested:
            recent_logs = self.log_heads(players.FORM_MATCHES)
            tables.validate_schema(
                tables.RECENT_MATCHES_TABLE, recent_logs, tables.PLAYER_MATCHES.types
            )
        else:
            tables.PLAYER_MATCHES.check(self.spark, self.data_dir)

    def played_matches(self) -> DataFrame:
        return matches.played_matches(self.fixtures())

    def team_form(self) -> DataFrame:
        return teams.team_form(self.history())

    def weighted_team_form(self) -> DataFrame:
        return teams.weighted_team_form(self.history())

    def schedules(self) -> DataFrame:
        totals = schedule.aggregate_schedule_totals(self.fixtures(), self.team_form())
        return schedule.split_valid_schedules(totals).rows

    def venue_schedules(self) -> DataFrame:
        totals = schedule.aggregate_venue_totals(
            self.fixtures(), self.weighted_team_form(), self.as_of
        )
        return schedule.split_valid_schedules(totals).rows

    def season_shortlist(self) -> DataFrame:
        return players.season_shortlist(
            repartition_for_dedup(self.season_players(), tables.PLAYER)
        )

    def roster_totals(self) -> Screened:
        """Return typed roster totals. Ingested rosters are already typed and have no rejects."""
        if not self.is_ingested:
            return players.roster_totals(self.rosters())
        typed_rosters = self.data_dir.table(tables.TEAM_ROSTERS.name).read()
        return Screened(typed_rosters, typed_rosters.limit(0))

    def roster_shortlist(self) -> DataFrame:
        return players.roster_shortlist(self.roster_totals().rows)

    def player_form(
        self,
        num_matches: int = players.FORM_MATCHES,
        shortlist: DataFrame | None = None,
    ) -> DataFrame:
        """Compute player form for the season shortlist, or for the given subset of it."""
        shortlist = self.season_shortlist() if shortlist is None else shortlist
        recent_matches = players.recent_matches(
            shortlist, self.log_heads(num_matches), num_matches
        )
        return players.player_form(recent_matches, self.as_of)

    def roster_player_form(
        self,
        num_matches: int = players.ROSTER_FORM_MATCHES,
        shortlist: DataFrame | None = None,
    ) -> DataFrame:
        """Compute player form for ``shortlist``, which defaults to the roster shortlist."""
        shortlist = self.roster_shortlist() if shortlist is None else shortlist
        return players.player_form(
            players.recent_matches(shortlist, self.logs(), num_matches), self.as_of
        )
