"""Player leaderboards by recent form and season totals. Ties are broken by lowest player ID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from touchline.form.players import filter_regular_players
from touchline.functions.football import (
    GOAL_WEIGHT,
    attacking_rating,
    expected_total,
    per_game,
)
from touchline.functions.ordering import highest_first
from touchline.operators.copies import repartition_for_dedup, top_n_repartitioned
from touchline.operators.ordered import with_row_number
from touchline.operators.top import top_n
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, SEASON_PLAYERS, TEAM

# Default leaderboard sizes.
FORM_LEADERS_LIMIT = 20
PER_GAME_LEADERS_LIMIT = 30
ATTACKING_LEADERS_LIMIT = 25

FORM_REPORT_COLUMNS = [
    "player_name",
    "team",
    "total_minutes_played",
    "xtotal",
    "xg",
    "xa",
    "key_passes",
    "shots",
    "goals",
    "assists",
    "latest_match",
]


def form_sort_order() -> list[Column]:
    """Order by ``xtotal`` descending, with nulls first so that incomplete metrics stay visible."""
    return [highest_first("xtotal", nulls_first=True), col("player_id")]


def get_form_leaders(
    form: DataFrame, limit: int = FORM_LEADERS_LIMIT, players: DataFrame | None = None
) -> DataFrame:
    """Return the top ``limit`` players per league by recent form.

    If ``form`` is not materialized, pass its source ``players``, which is cheaper to probe.
    """
    leaders = top_n_repartitioned(
        form, PLAYER, ["league"], form_sort_order(), limit, "place", players
    )
    return leaders.select(*PLAYER, "place", *FORM_REPORT_COLUMNS, "team_played_against")


def get_global_form_leaders(
    form: DataFrame, limit: int = FORM_LEADERS_LIMIT
) -> DataFrame:
    """Return form leaders across all leagues, keeping each player's first league by name."""
    deduplicated = top_n(
        form.filter(col("xtotal").isNotNull()), ["player_id"], ["league"], 1
    )
    leaders = deduplicated.orderBy(form_sort_order()).limit(limit)
    ranked = leaders.withColumn(
        "place", row_number().over(Window.orderBy(form_sort_order()))
    )
    return ranked.select(*PLAYER, "place", *FORM_REPORT_COLUMNS)


def rank_in_team(form: DataFrame) -> DataFrame:
    players = materialize(form.select(*PLAYER, "player_name", "team", "xtotal"))
    return with_row_number(players, TEAM, form_sort_order(), "row_num")


def compute_per_game_rates(players: DataFrame) -> DataFrame:
    """Return season totals with rates per game (not per 90 minutes)."""
    output_cols = (
        "player_name",
        "games",
        "minutes_played",
        "goals",
        "assists",
        "xg",
        "xa",
    )
    return SEASON_PLAYERS.distinct(
        repartition_for_dedup(players, PLAYER),
        *output_cols,
        expected_total().alias("xtotal"),
        per_game(expected_total()).alias("xtotal_per_game"),
        per_game("xg_chain").alias("xg_chain_per_game"),
    )


def get_per_game_leaders(
    players: DataFrame, limit: int = PER_GAME_LEADERS_LIMIT
) -> DataFrame:
    regulars = filter_regular_players(players)
    return _get_season_leaders(
        compute_per_game_rates(regulars), "xtotal_per_game", limit, regulars
    )


def compute_attacking_ratings(
    players: DataFrame, goal_weight: float = GOAL_WEIGHT
) -> DataFrame:
    player_cols = ("player_name", "positions", "team_title", "games", "minutes_played")
    rating = attacking_rating(goal_weight).alias("attacking_rating")
    players = repartition_for_dedup(players, PLAYER)
    return SEASON_PLAYERS.distinct(
        players, *player_cols, rating, "xg", "xa", "goals", "assists"
    )


def attacking_leaders(
    players: DataFrame,
    limit: int = ATTACKING_LEADERS_LIMIT,
    goal_weight: float = GOAL_WEIGHT,
) -> DataFrame:
    ratings = compute_attacking_ratings(players, goal_weight)
    return _get_season_leaders(ratings, "attacking_rating", limit, players)


def _get_season_leaders(
    scores: DataFrame, score_col: str, limit: int, players: DataFrame
) -> DataFrame:
    order = [highest_first(score_col), "player_id"]
    leaders = top_n_repartitioned(
        scores, PLAYER, ["league"], order, limit, "place", players
    )
    return leaders.select(*PLAYER, "place", *scores.drop(*PLAYER).columns)
