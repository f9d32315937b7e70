"""Jobs that each run one analysis over the raw tables in ``data_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.analysis import absences, backtests, players, replay, sketches, teams
from touchline.defaults import SEASON_START, TABLES_AS_OF
from touchline.form.players import roster_totals
from touchline.form.season import Season
from touchline.functions.dates import Weeks
from touchline.sources.tables import Source
from touchline.sources.warehouse import Warehouse


def league_table(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute league standings by actual results and by expected points.

    A team ranked much higher by results than by expected points has probably been lucky.
    """
    return teams.league_table(Season(spark, data_dir).history())


def result_streaks(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each team's current and longest winning, unbeaten and clean-sheet streaks.

    A match with a missing score ends a streak; a gap in the history does not.
    """
    return teams.result_streaks(Season(spark, data_dir).history())


def home_advantage_rollup(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Measure home advantage by month, by league and overall.

    ``home_ratio`` is the empirical counterpart of the fixed weight in ``weighted_team_form``.
    """
    return teams.home_advantage(Season(spark, data_dir).played_matches())


def comparable_team_groups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group teams into connected components linked by matches or shared players.

    Ratings from different groups have no common baseline and should not be compared.
    """
    season = Season(spark, data_dir)
    return teams.comparable_groups(
        season.fixtures(), season.played_matches(), season.rosters()
    )


def per_90_percentiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute league and global percentiles of xG + xA per 90 minutes for regular players, by role.

    This highlights players such as attacking defenders, who would not reach an overall leaderboard.
    """
    return players.per_90_percentiles(Season(spark, data_dir).season_players())


def player_attack_share(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's share of their team's expected goals plus assists.

    ``is_core`` flags the smallest set of players who account for half the total. When that set is
    small, one pick captures much of the team's returns.
    """
    return players.compute_attack_shares(
        roster_totals(Season(spark, data_dir).rosters()).rows
    )


def player_absence_impact(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each team's xG and xGA with and without each player during their time at the club.

    ``missed_in_a_row`` identifies currently absent players. Undated matches and players without
    match logs are excluded.
    """
    season = Season(spark, data_dir)
    return absences.absence_impact(
        season.history(), season.match_dates(), season.spells(), season.logs()
    )


def defence_leaks_by_role(
    spark: SparkSession, data_dir: Source, *, season_start: date = SEASON_START
) -> DataFrame:
    """Aggregate what each team has conceded this season to forwards, midfielders and defenders.

    Use this to choose which player role to field against a team.
    """
    season = Season(spark, data_dir)
    return players.compute_conceded_by_role(
        season.logs_since(season_start), season.season_players()
    )


def finishing_by_season(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the ratio of goals to expected goals for each player and season.

    Previous-season and career-to-date ratios help distinguish finishing skill from a lucky season.
    """
    return players.finishing_by_season(Season(spark, data_dir).logs())


def approx_output_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate quantiles of attacking output per appearance in each league.

    They show how much stricter a fixed shortlist threshold is in a low-scoring league than in a
    high-scoring one.
    """
    return sketches.estimate_output_quantiles(Season(spark, data_dir).logs())


def approx_active_players(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct player counts by month, by league and overall.

    The monthly sketches are written to ``monthly_player_sketches`` and can be merged into other
    rollups without rescanning the logs.
    """
    monthly_sketches = sketches.build_monthly_player_sketches(
        Season(spark, data_dir).logs()
    )
    stored_sketches = (
        Warehouse(spark, output)
        .table("monthly_player_sketches")
        .replace(monthly_sketches)
    )
    return sketches.estimate_active_players(stored_sketches)


def form_settings_backtest(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Measure the forecast error of team form for several window sizes and venue weights.

    Each match is predicted from earlier matches only, so the row with the lowest error identifies
    the best settings.
    """
    return backtests.backtest_form_settings(Season(spark, data_dir).history())


def form_picks_backtest(
    spark: SparkSession,
    data_dir: Source,
    *,
    season_start: date = SEASON_START,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Compare the weekly goals and assists of the form leaders with those of other candidates.

    This measures whether picking players on recent form improves returns.
    """
    weeks = Weeks.completed(season_start, as_of.date())
    return backtests.backtest_form_leaders(Season(spark, data_dir).logs(), weeks)


def fixture_picks_backtest(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    season_start: date = SEASON_START,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Backtest the weekly picks of the main report and both squad reports.

    Returns one row per league, week and report. The reports pick different numbers of players, so
    compare them by ``returns_per_pick``. Matches whose date cannot be inferred from the fixtures
    are written to ``undated_matches``, where ``known`` is the date from which the result was
    treated as available, or null if it never was.
    """
    results, undated_matches = replay.replay_pick_reports(
        Season(spark, data_dir, as_of), season_start
    )
    Warehouse(spark, output).table("undated_matches").replace(undated_matches)
    return results
