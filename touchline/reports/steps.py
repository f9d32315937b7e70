"""Intermediate report steps, each run on full tables to help explain a pick."""

from pyspark.sql import DataFrame, SparkSession

from touchline.form.season import Season
from touchline.functions.ordering import highest_first
from touchline.operators.joins import lookup
from touchline.operators.ordered import with_row_number
from touchline.reports import leaders, picks, teams
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, TEAM, Source


def worst_defences(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return team form ranked within each league, worst defence first."""
    form = Season(spark, data_dir).team_form()
    return with_row_number(
        form, ["league"], [highest_first("defending_rating"), "team"]
    )


def players_by_form(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank shortlisted players within each league, best form first."""
    form = materialize(Season(spark, data_dir).player_form())
    return with_row_number(form, ["league"], leaders.form_sort_order())


def easiest_schedules(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the six teams per league that the main report selects from."""
    return teams.get_easiest_schedules(Season(spark, data_dir).schedules())


def players_in_teams(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Filter player form to the teams with the easiest schedules, keeping all columns."""
    form = Season(spark, data_dir).player_form()
    return lookup(form, easiest_schedules(spark, data_dir), TEAM, "left_semi")


def attach_opponents(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join player form to upcoming opponents, dropping players whose team has no schedule."""
    season = Season(spark, data_dir)
    return picks.join_opponents(season.player_form(), season.schedules())


def weakest_defences_ahead(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the twenty teams per league that the squad report selects from."""
    return teams.get_teams_facing_weakest_defences(
        Season(spark, data_dir).venue_schedules()
    )


def recently_active(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return shortlisted roster players who played in the last fifteen days."""
    return picks.filter_recently_active(Season(spark, data_dir).roster_player_form())


def pick_per_team(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the three active players per team that the squad report would select."""
    return picks.select_players_per_team(recently_active(spark, data_dir))


def attach_schedule(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Inner join shortlisted roster players to their team's venue schedule scores."""
    season = Season(spark, data_dir)
    return picks.join_schedule(season.roster_player_form(), season.venue_schedules())


def per_game_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's per-game season rates, which are null for players with no games."""
    return leaders.compute_per_game_rates(Season(spark, data_dir).season_players())


def player_attacking_rating(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's attacking rating for the season."""
    return leaders.compute_attacking_ratings(Season(spark, data_dir).season_players())


def top_attackers(
    spark: SparkSession,
    data_dir: Source,
    *,
    count: int = leaders.ATTACKING_LEADERS_LIMIT
) -> DataFrame:
    """Return the top ``count`` players across all leagues, by attacking rating descending."""
    ratings = player_attacking_rating(spark, data_dir)
    return ratings.orderBy(highest_first("attacking_rating"), *PLAYER).limit(count)
