"""Jobs that each compute one report from the raw tables in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import TABLES_AS_OF
from touchline.form.schedule import get_next_upcoming_fixtures, with_venue_ratings
from touchline.form.season import Season
from touchline.functions.football import GOAL_WEIGHT
from touchline.reports import fixtures, picks, shortlists
from touchline.reports import leaders as boards
from touchline.reports import teams as team_reports
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.tables import Source


def fixture_picks(
    spark: SparkSession, data_dir: Source, *, teams: int = team_reports.PICK_TEAMS_LIMIT
) -> DataFrame:
    """Recommend shortlisted players from the teams facing the weakest defences in each league.

    This is the main report. It ranks all such players by recent expected goals plus assists and
    lists their upcoming opponents.
    """
    season = Season(spark, data_dir)
    return picks.build_picks_from_shortlist(
        season.schedules(),
        season.season_shortlist(),
        lambda candidates: season.player_form(shortlist=candidates),
        teams,
    )


def squad_picks(
    spark: SparkSession,
    data_dir: Source,
    *,
    as_of: datetime = TABLES_AS_OF,
    teams: int = team_reports.SQUAD_TEAMS_LIMIT,
    players: int = picks.SQUAD_PLAYERS_PER_TEAM,
    days: int = picks.ACTIVITY_WINDOW_DAYS,
    pick: picks.PickStrategy = "lowest",
) -> DataFrame:
    """Select active players from each team facing weak defences, using venue-specific ratings.

    Players with no appearance in the last ``days`` days are excluded as likely injured or dropped.
    By default, each team's lowest-ranked shortlisted players are selected; see ``pick``.
    """
    season = Season(spark, data_dir, as_of)
    schedules, form = run_concurrently(
        spark, season.venue_schedules, season.roster_player_form
    )
    return picks.squad_picks(schedules, form, teams, players, days, pick)


def squad_picks_best(
    spark: SparkSession, data_dir: Source, *, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Build the squad report for five teams per league, with the top three players from each.

    Returns at most fifteen players per league, roughly the size of one squad.
    """
    teams = team_reports.BEST_SQUAD_TEAMS_LIMIT
    return squad_picks(spark, data_dir, as_of=as_of, teams=teams, pick="highest")


def clean_sheet_picks(
    spark: SparkSession,
    data_dir: Source,
    *,
    as_of: datetime = TABLES_AS_OF,
    teams: int = team_reports.PICK_TEAMS_LIMIT,
) -> DataFrame:
    """Select goalkeepers and defenders from each league's top teams by expected clean sheets.

    The other reports rank by goals and assists, so they rarely include defensive players.
    """
    season = Season(spark, data_dir)
    upcoming_fixtures = get_next_upcoming_fixtures(season.fixtures(), as_of)
    rated_fixtures = with_venue_ratings(upcoming_fixtures, season.weighted_team_form())
    return picks.build_clean_sheet_picks(rated_fixtures, season.season_players(), teams)


def player_projection(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Combine form and fixture difficulty into one projected score per player.

    Unlike the pick reports, this allows comparing a strong player with hard fixtures to an average
    player with easy ones.
    """
    season = Season(spark, data_dir)
    inputs = run_concurrently(
        spark, season.player_form, season.schedules, season.team_form
    )
    return picks.compute_player_projection(*inputs)


def form_leaders(
    spark: SparkSession, data_dir: Source, *, leaders: int = boards.FORM_LEADERS_LIMIT
) -> DataFrame:
    """Rank each league's top players by recent expected goals plus assists, ignoring fixtures.

    Players with a missing metric are ranked first so that they get reviewed.
    """
    season = Season(spark, data_dir)
    return boards.get_form_leaders(
        season.player_form(), leaders, season.season_players()
    )


def world_form_leaders(
    spark: SparkSession, data_dir: Source, *, leaders: int = boards.FORM_LEADERS_LIMIT
) -> DataFrame:
    """Rank the top players by recent form across all leagues.

    Each player appears at most once. Rows with incomplete metrics are excluded.
    """
    return boards.get_global_form_leaders(
        Season(spark, data_dir).player_form(), leaders
    )


def rank_in_team(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank shortlisted players within each team by recent expected goals plus assists.

    Useful for identifying the current main attackers of a team that has already been selected.
    """
    return boards.rank_in_team(Season(spark, data_dir).player_form())


def per_game_leaders(
    spark: SparkSession,
    data_dir: Source,
    *,
    leaders: int = boards.PER_GAME_LEADERS_LIMIT,
) -> DataFrame:
    """Rank each league's top players by expected goals plus assists per game over the season.

    This is less volatile than recent form. Players with three games or fewer are excluded.
    """
    return boards.get_per_game_leaders(
        Season(spark, data_dir).season_players(), leaders
    )


def attacking_leaders(
    spark: SparkSession,
    data_dir: Source,
    *,
    leaders: int = boards.ATTACKING_LEADERS_LIMIT,
    goal_weight: float = GOAL_WEIGHT,
) -> DataFrame:
    """Rank each league's top players by season attacking rating, giving goals extra weight.

    The rating is cumulative, so it rewards playing time as much as performance.
    """
    return boards.attacking_leaders(
        Season(spark, data_dir).season_players(), leaders, goal_weight
    )


def best_defences(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return team form with ascending and descending ranks by chances conceded.

    Use the best defences to choose defenders and the worst to find easy opponents for attackers.
    Unrated teams come last in both rankings.
    """
    return team_reports.rank_defences(materialize(Season(spark, data_dir).team_form()))


def weakest_attacks_ahead(
    spark: SparkSession, data_dir: Source, *, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Rank venue schedules by upcoming opponents' attacks and, separately, by their defences.

    The first rank is for choosing defenders and the second for choosing attackers.
    """
    schedules = materialize(Season(spark, data_dir, as_of).venue_schedules())
    return team_reports.rank_by_weakest_opponent_attack(schedules)


def easiest_known_schedules(
    spark: SparkSession, data_dir: Source, *, teams: int = team_reports.PICK_TEAMS_LIMIT
) -> DataFrame:
    """Return each league's teams facing the weakest defences, ranking unrated schedules last.

    Early in a season, many schedules are unrated and would otherwise take all the top ranks.
    """
    schedules = Season(spark, data_dir).schedules()
    return team_reports.get_easiest_schedules(schedules, teams, unrated_first=False)


def fixture_ticker(
    spark: SparkSession, data_dir: Source, *, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """List each team's remaining fixtures with opponent ratings.

    Overdue matches and unknown opponents are flagged rather than rejected.
    """
    season = Season(spark, data_dir)
    return fixtures.fixture_ticker(season.fixtures(), season.team_form(), as_of)


def blank_and_double_weeks(
    spark: SparkSession, data_dir: Source, *, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Find upcoming weeks in which a team has no fixture or more than one.

    Its players then score no points, or score in multiple matches. Weeks with no fixtures in the
    entire league are excluded.
    """
    return fixtures.blank_and_double_weeks(Season(spark, data_dir).fixtures(), as_of)


def record_against_next_opponent(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's head-to-head totals against their next opponent.

    Includes only league matches between the two teams, from any season. Totals are zero for players
    with no such appearances.
    """
    season = Season(spark, data_dir)
    return fixtures.record_against_next_opponent(
        season.season_players(), season.fixtures(), season.logs()
    )


def union_shortlists(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Union the season and roster shortlists, tagging each row with its ``origin``.

    Rows are not deduplicated, so the two selection rules can be compared per player.
    """
    season = Season(spark, data_dir)
    return shortlists.build_watch_list(
        season.season_shortlist(), season.roster_shortlist()
    )


def shortlist_size(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count each shortlist's players per league and estimate the time to crawl their pages.

    Useful for sizing a crawl before it starts. Leagues with no shortlisted players report zeros.
    """
    season = Season(spark, data_dir)
    leagues = (
        season.season_players()
        .select("league")
        .union(season.rosters().select("league"))
    )
    return shortlists.compute_shortlist_sizes(
        union_shortlists(spark, data_dir), leagues
    )
