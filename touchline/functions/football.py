"""Football-specific column expressions, using the column names shared by all tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, try_divide, when

from touchline.functions.columns import ColumnOrName, as_column

# Weight of expected goals relative to expected assists in a player's attacking rating.
GOAL_WEIGHT = 1.2


def expected_total() -> Column:
    """Return expected goals plus expected assists."""
    return col("xg") + col("xa")


def attacking_rating(goal_weight: float = GOAL_WEIGHT) -> Column:
    return goal_weight * col("xg") + col("xa")


def per_game(metric: ColumnOrName) -> Column:
    return try_divide(metric, "games")


def per_90(metric: ColumnOrName) -> Column:
    return try_divide(90.0 * as_column(metric), "minutes_played")


def player_role() -> Column:
    """Return a player's first position code."""
    return substring_index("positions", " ", 1)


def by_side(home_value: ColumnOrName, away_value: ColumnOrName) -> Column:
    """Select a value by the fixture's ``side``. Anything other than ``a`` is treated as home."""
    return when(col("side") == "a", as_column(away_value)).otherwise(
        as_column(home_value)
    )


def fixture_opponent() -> Column:
    return by_side("away_team", "home_team")


def match_opponent() -> Column:
    """Return the opponent of the player's ``team`` in a match log entry.

    Logs don't record which side the player was on, so for a match played for a former club this
    returns the home team.
    """
    return when(col("h_team").eqNullSafe(col("team")), col("a_team")).otherwise(
        col("h_team")
    )
