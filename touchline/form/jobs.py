"""Jobs that each derive one form table from the raw tables in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import TABLES_AS_OF
from touchline.form import players, rolling, schedule, teams
from touchline.form.matches import validate_listings, split_valid_listings
from touchline.form.schedule import SCHEDULE_TABLE
from touchline.form.season import Season
from touchline.sources.scratch import materialize, staged
from touchline.sources.tables import Source
from touchline.sources.warehouse import Warehouse


def team_form(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    matches: int = teams.FORM_MATCHES,
) -> DataFrame:
    """Write each team's recent expected goals for and against to ``team_form``.

    Each rating is the sum of the home and away averages, so a run of home matches doesn't bias it.
    It is null until the team has played both home and away.
    """
    form = teams.team_form(Season(spark, data_dir).history(), matches)
    return Warehouse(spark, output).table("team_form").replace(form)


def weighted_team_form(
    spark: SparkSession,
    data_dir: Source,
    *,
    matches: int = teams.WEIGHTED_FORM_MATCHES,
    weight: float = teams.VENUE_WEIGHT,
) -> DataFrame:
    """Compute venue-weighted team form over a longer window.

    Expected goals created away and conceded at home are multiplied by ``weight`` in the two ratings;
    the totals and averages are unweighted.
    """
    return teams.weighted_team_form(Season(spark, data_dir).history(), matches, weight)


def schedule_strength(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    ahead: int = schedule.FIXTURES_AHEAD,
) -> DataFrame:
    """Write each team's upcoming schedule strength to ``team_future_opponents_ratings``.

    Opponent ratings are summed, so more fixtures mean a higher score. Teams facing an opponent with
    no form data are written to the rejects instead.
    """
    season = Season(spark, data_dir)
    with staged(
        schedule.aggregate_schedule_totals(season.fixtures(), season.team_form(), ahead)
    ) as totals:
        return schedule.split_valid_schedules(totals).store(
            Warehouse(spark, output), SCHEDULE_TABLE
        )


def venue_schedule_strength(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    as_of: datetime = TABLES_AS_OF,
    ahead: int = schedule.FIXTURES_AHEAD,
) -> DataFrame:
    """Write venue-adjusted schedule strength to ``venue_schedules``.

    Useful for leagues where home and away form differ widely. Overdue fixtures are excluded, and
    form data is required for both the team and its opponents.
    """
    season = Season(spark, data_dir)
    venue_totals = schedule.aggregate_venue_totals(
        season.fixtures(), season.weighted_team_form(), as_of, ahead
    )
    with staged(venue_totals) as totals:
        return schedule.split_valid_schedules(totals).store(
            Warehouse(spark, output), "venue_schedules"
        )


def player_form(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    as_of: datetime = TABLES_AS_OF,
    matches: int = players.FORM_MATCHES,
) -> DataFrame:
    """Write each shortlisted player's totals over their latest matches to ``player_form``.

    Uses the first entries in the player's match log, including matches for other clubs.
    Use ``days_since_last_match`` to identify stale form.
    """
    form = Season(spark, data_dir, as_of).player_form(matches)
    return Warehouse(spark, output).table("player_form").replace(form)


def roster_player_form(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    as_of: datetime = TABLES_AS_OF,
    matches: int = players.ROSTER_FORM_MATCHES,
) -> DataFrame:
    """Compute player form for the squad report, using the roster shortlist.

    Returns one row per team and player. Roster rows with malformed stats are written to
    ``roster_player_form_rejects``.
    """
    season = Season(spark, data_dir, as_of)
    malformed = season.roster_totals().rejects
    Warehouse(spark, output).table("roster_player_form_rejects").replace(malformed)
    return season.roster_player_form(matches)


def played_matches(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Write one row per completed match, with a parsed kickoff timestamp and numeric scores.

    This table is the input to all ratings and models. Invalid listings are written to the rejects
    with a rejection reason.
    """
    with staged(validate_listings(Season(spark, data_dir).fixtures())) as validated:
        return split_valid_listings(validated).store(
            Warehouse(spark, output), "played_matches"
        )


def rolling_team_form(
    spark: SparkSession, data_dir: Source, *, matches: int = teams.FORM_MATCHES
) -> DataFrame:
    """Compute each team's rolling attacking and defending ratings after every match.

    Useful for tracking trends in form. The ratings for a team's latest match equal those in
    ``team_form``.
    """
    return rolling.rolling_team_form(Season(spark, data_dir).history(), matches)


def rolling_player_form(
    spark: SparkSession, data_dir: Source, *, matches: int = players.FORM_MATCHES
) -> DataFrame:
    """Compute each player's rolling totals and rest days for every match log entry.

    Covers all players and seasons, for charting a career or measuring how long spells of form last.
    """
    return rolling.rolling_player_form(Season(spark, data_dir).logs(), matches)


def prematch_form(
    spark: SparkSession, data_dir: Source, *, matches: int = teams.FORM_MATCHES
) -> DataFrame:
    """Compute both teams' form as of kickoff for each played match.

    Only strictly earlier matches are included, so the rows can be used to train or evaluate a model
    without target leakage.
    """
    return rolling.prematch_form(
        materialize(Season(spark, data_dir).played_matches()), matches
    )
