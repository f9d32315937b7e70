"""Intermediate steps of the form pipeline, each run on full tables to help explain a rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from touchline.form import players, schedule, teams
from touchline.form.season import Season
from touchline.functions import football
from touchline.functions.aggregates import collect_ordered_list
from touchline.operators.top import top_n
from touchline.sources.tables import (
    PLAYER,
    SEASON_PLAYERS,
    TEAM,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
    Source,
)


def last_team_matches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's last six matches, which determine its form."""
    return teams.get_last_matches(Season(spark, data_dir).history())


def venue_split(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return every played match with its metrics split into home and away columns."""
    history = Season(spark, data_dir).history()
    return teams.split_by_venue(
        TEAM_PAST_MATCHES.distinct(history, "h_a", "xg", "xga", "xpts")
    )


def team_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's totals over its last six matches, overall and by venue."""
    return teams.aggregate_team_totals(
        teams.split_by_venue(last_team_matches(spark, data_dir))
    )


def venue_averages(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's recent expected goals for and against per match, by venue."""
    totals = team_totals(spark, data_dir)
    averages = teams.compute_venue_averages(totals)
    return totals.withColumns(averages).select(*TEAM, *averages)


def team_ratings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's defending and attacking ratings."""
    return (
        Season(spark, data_dir)
        .team_form()
        .select(*TEAM, "defending_rating", "attacking_rating")
    )


def weighted_team_ratings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's weighted defending and attacking ratings."""
    form = Season(spark, data_dir).weighted_team_form()
    return form.select(*TEAM, "defending_rating", "attacking_rating")


def ordered_lists(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the outcomes of each team's last six matches, oldest first."""
    outcomes = TEAM_PAST_MATCHES.distinct(Season(spark, data_dir).history(), "outcome")
    recent_outcomes = top_n(outcomes, TEAM, [desc("match_seq")], teams.FORM_MATCHES)
    return recent_outcomes.groupBy(TEAM).agg(
        collect_ordered_list("outcome", "match_seq").alias("outcomes")
    )


def fixture_opponent(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each fixture's opponent, derived from ``side``."""
    opponent = football.fixture_opponent().alias("opponent")
    return TEAM_MATCH_DATA.distinct(Season(spark, data_dir).fixtures(), opponent)


def fixture_venue(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each fixture's venue and opponent, derived from the team names."""
    fixtures = Season(spark, data_dir).fixtures()
    return TEAM_MATCH_DATA.distinct(fixtures, *schedule.venue_and_opponent())


def unplayed_fixtures(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return all unplayed fixtures, including overdue ones."""
    return schedule.get_unplayed_fixtures(Season(spark, data_dir).fixtures()).distinct()


def upcoming_fixtures(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return all future fixtures."""
    season = Season(spark, data_dir)
    return schedule.get_upcoming_fixtures(season.fixtures(), season.as_of).distinct()


def next_fixtures(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's first six unplayed fixtures by kickoff."""
    return schedule.get_next_fixtures(Season(spark, data_dir).fixtures())


def next_upcoming_fixtures(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's first six future fixtures by ``fixture_seq``."""
    season = Season(spark, data_dir)
    return schedule.get_next_upcoming_fixtures(season.fixtures(), season.as_of)


def opponent_ratings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's next six fixtures with the opponent's defending and attacking ratings."""
    form = Season(spark, data_dir).team_form()
    return schedule.with_opponent_ratings(next_fixtures(spark, data_dir), form)


def venue_ratings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's next six future fixtures with both teams' venue averages."""
    form = Season(spark, data_dir).weighted_team_form()
    return schedule.with_venue_ratings(next_upcoming_fixtures(spark, data_dir), form)


def opponent_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's schedule totals before validation, with any unmatched team names."""
    season = Season(spark, data_dir)
    return schedule.aggregate_schedule_totals(season.fixtures(), season.team_form())


def venue_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's venue schedule totals before validation, with any unmatched team names."""
    season = Season(spark, data_dir)
    return schedule.aggregate_venue_totals(
        season.fixtures(), season.weighted_team_form(), season.as_of
    )


def expected_total(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each player's expected goals plus expected assists for the season."""
    xtotal = football.expected_total().alias("xtotal")
    return SEASON_PLAYERS.distinct(
        Season(spark, data_dir).season_players(), "xg", "xa", xtotal
    )


def regular_players(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return season totals for players with more than three games."""
    return SEASON_PLAYERS.distinct(
        players.filter_regular_players(Season(spark, data_dir).season_players())
    )


def player_shortlist(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the regular players who meet the per-game shortlist threshold."""
    return Season(spark, data_dir).season_shortlist()


def roster_shortlist(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the roster players whose season totals meet the shortlist threshold."""
    return Season(spark, data_dir).roster_shortlist()


def recent_player_matches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the latest six match log entries for each player."""
    return players.get_latest_entries(Season(spark, data_dir).logs())


def match_opponent(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the shortlisted players' recent matches, each with its opponent."""
    season = Season(spark, data_dir)
    return players.recent_matches(season.season_shortlist(), season.logs())


def player_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each shortlisted player's totals, opponents and dates over their recent matches."""
    return players.aggregate_player_totals(match_opponent(spark, data_dir))


def dates_newest_first(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the dates of each shortlisted player's recent matches."""
    return player_totals(spark, data_dir).select(*PLAYER, "date_played")


def days_since_match(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the number of days since each shortlisted player's last match."""
    form = Season(spark, data_dir).player_form()
    return form.select(*PLAYER, "latest_match", "days_since_last_match")
