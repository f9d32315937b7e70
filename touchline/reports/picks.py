"""Player recommendations based on recent form and fixture difficulty."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, exp, row_number, size, try_divide

from touchline.form.players import filter_regular_players
from touchline.functions.aggregates import strict_sum
from touchline.functions.football import per_game, player_role
from touchline.functions.ordering import highest_first
from touchline.operators.copies import has_oversized_group
from touchline.operators.joins import lookup
from touchline.operators.ordered import GroupOrder, with_row_number
from touchline.operators.top import top_n
from touchline.reports.leaders import FORM_REPORT_COLUMNS, form_sort_order
from touchline.reports.teams import (
    PICK_TEAMS_LIMIT,
    SQUAD_TEAMS_LIMIT,
    get_easiest_schedules,
    get_teams_facing_weakest_defences,
)
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, SEASON_PLAYERS, TEAM

# The squad report selects three players per team from those who played in the last 15 days.
SQUAD_PLAYERS_PER_TEAM = 3
ACTIVITY_WINDOW_DAYS = 15

DEFENSIVE_ROLES = ("GK", "D")

PickStrategy = Literal["lowest", "highest"]

_SQUAD_COLUMNS = [
    *TEAM,
    "player_id",
    "place",
    "player_name",
    "xtotal",
    "xg",
    "xa",
    "goals",
    "assists",
    "sum_of_defence_against",
    "attacking_rating",
    "oldest_match",
    "latest_match",
    "avg_minutes_played",
]


def join_opponents(form: DataFrame, schedules: DataFrame) -> DataFrame:
    """Inner join player form to ``schedules`` on team, adding opponents as ``playing_against``."""
    opponents = schedules.select(*TEAM, col("opponents").alias("playing_against"))
    return lookup(form, opponents, TEAM).select(
        *PLAYER, *FORM_REPORT_COLUMNS, "playing_against"
    )


def rank_picks(picks: DataFrame, known_to_fit: bool = False) -> DataFrame:
    ranked = GroupOrder(picks, ["league"], form_sort_order(), known_to_fit).numbered(
        picks, "place"
    )
    return ranked.select(*PLAYER, "place", *FORM_REPORT_COLUMNS, "playing_against")


def fixture_picks(
    schedules: DataFrame, form: DataFrame, max_teams: int = PICK_TEAMS_LIMIT
) -> DataFrame:
    """Rank players by form for the teams with the easiest schedules in each league."""
    return rank_picks(
        materialize(join_opponents(form, get_easiest_schedules(schedules, max_teams)))
    )


def build_picks_from_shortlist(
    schedules: DataFrame,
    shortlist: DataFrame,
    compute_form: Callable[[DataFrame], DataFrame],
    max_teams: int = PICK_TEAMS_LIMIT,
) -> DataFrame:
    """Build the same report as ``fixture_picks``, computing form for selected teams only."""
    easiest_schedules = get_easiest_schedules(schedules, max_teams)
    opponents = easiest_schedules.select(
        *TEAM, col("opponents").alias("playing_against")
    )
    candidates = materialize(lookup(shortlist, opponents, TEAM))
    picks = compute_form(candidates).join(
        candidates.select(*PLAYER, "playing_against"), PLAYER
    )
    if has_oversized_group(candidates, ["league"]):
        return rank_picks(materialize(picks))
    return rank_picks(picks, known_to_fit=True)


def filter_recently_active(
    form: DataFrame, days: int = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    return form.filter(col("days_since_last_match") < days)


def join_schedule(form: DataFrame, venue_schedules: DataFrame) -> DataFrame:
    """Inner join player form to ``venue_schedules`` on team, adding the two schedule scores."""
    scores = venue_schedules.select(*TEAM, "sum_of_defence_against", "attacking_rating")
    return lookup(form, scores, TEAM)


def select_players_per_team(
    form: DataFrame,
    players_per_team: int = SQUAD_PLAYERS_PER_TEAM,
    pick: PickStrategy = "lowest",
) -> DataFrame:
    """Select each team's top or bottom players by ``xtotal``."""
    if pick not in ("lowest", "highest"):
        raise ValueError(f"pick must be 'lowest' or 'highest', not {pick!r}")
    order = [
        sort_key.desc() if pick == "lowest" else sort_key
        for sort_key in _squad_sort_order()
    ]
    return top_n(form, TEAM, order, players_per_team)


def squad_picks(
    venue_schedules: DataFrame,
    form: DataFrame,
    max_teams: int = SQUAD_TEAMS_LIMIT,
    players_per_team: int = SQUAD_PLAYERS_PER_TEAM,
    days: int = ACTIVITY_WINDOW_DAYS,
    pick: PickStrategy = "lowest",
) -> DataFrame:
    """Select recently active players from each of the teams facing the weakest defences.

    The default matches the established report, which lists each team's lowest-ranked shortlisted
    players. Pass ``pick="highest"`` for the highest-ranked.
    """
    candidates = select_players_per_team(
        filter_recently_active(form, days), players_per_team, pick
    )
    picks = join_schedule(
        candidates, get_teams_facing_weakest_defences(venue_schedules, max_teams)
    )
    # Each window partition has at most max_teams * players_per_team rows.
    league_window = Window.partitionBy("league").orderBy(*_squad_sort_order(), "team")
    return picks.withColumn("place", row_number().over(league_window)).select(
        _SQUAD_COLUMNS
    )


def compute_player_projection(
    form: DataFrame, schedules: DataFrame, team_form: DataFrame
) -> DataFrame:
    """Scale recent ``xtotal`` per match by upcoming defences relative to the league average."""
    league_avg = team_form.groupBy("league").agg(
        avg("defending_rating").alias("average_defence")
    )
    schedules_with_avg = lookup(schedules, league_avg, ["league"], "left")
    xtotal_per_match = col("xtotal") / size("date_played")
    weighted_xtotal = xtotal_per_match * col("overall_opponent_defending_rating")
    projections = lookup(form, schedules_with_avg, TEAM).select(
        *PLAYER,
        "player_name",
        "team",
        size("opponents").alias("fixtures"),
        xtotal_per_match.alias("xtotal_per_match"),
        try_divide(weighted_xtotal, "average_defence").alias("projected_xtotal"),
    )
    order = [highest_first("projected_xtotal"), "player_id"]
    return with_row_number(materialize(projections), ["league"], order)


def build_clean_sheet_picks(
    rated_fixtures: DataFrame, players: DataFrame, max_teams: int = PICK_TEAMS_LIMIT
) -> DataFrame:
    """Select regular keepers and defenders from each league's top teams by expected clean sheets.

    Goals conceded are modelled as Poisson, with a rate equal to the mean of the team's defence and
    the opponent's attack ratings for the venue. Teams with an unrated fixture are excluded.
    """
    poisson_rate = (col("defending_rating") + col("attack_of_team_against")) / 2
    projections = rated_fixtures.groupBy(TEAM).agg(
        count("*").alias("fixtures"),
        strict_sum(exp(-poisson_rate)).alias("expected_clean_sheets"),
    )
    order = [highest_first("expected_clean_sheets"), "team"]
    top_teams = top_n(projections.dropna(), ["league"], order, max_teams, "team_place")
    defensive_players = SEASON_PLAYERS.distinct(
        filter_regular_players(players).filter(player_role().isin(*DEFENSIVE_ROLES)),
        col("team_title").alias("team"),
        "player_name",
        player_role().alias("player_role"),
        per_game("minutes_played").alias("minutes_per_game"),
    )
    return lookup(defensive_players, top_teams, TEAM)


def _squad_sort_order() -> list[Column]:
    return [highest_first("xtotal"), col("player_id")]
