"""Validate and parse played matches into the typed rows used by the ratings and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from touchline.functions.text import kickoff_time, number, whole_number
from touchline.operators.joins import lookup
from touchline.sources.screened import Screened
from touchline.sources.tables import TEAM, TEAM_MATCH_DATA

MATCH_KEY = ["league", "home_team", "fixture_seq"]
SCORE_COLUMNS = ("goals_home", "goals_away", "xgoals_home", "xgoals_away")


def parse_scores() -> dict[str, Column]:
    parsers = (whole_number, whole_number, number, number)
    return {name: parse(name) for name, parse in zip(SCORE_COLUMNS, parsers)}


def validate_listings(fixtures: DataFrame) -> DataFrame:
    """Return home listings of played matches, with the first failed check (if any) as ``reason``."""
    played_at_home = fixtures.filter(col("is_result") & (col("side") == "h"))
    listings = TEAM_MATCH_DATA.distinct(
        played_at_home, "away_team", "kickoff", *SCORE_COLUMNS
    )
    teams = fixtures.select("league", col("team").alias("away_team")).distinct()
    joined = lookup(
        listings, teams.withColumn("known", lit(True)), teams.columns, "left"
    )

    reason = when(kickoff_time("kickoff").isNull(), "bad_kickoff")
    for name, value in parse_scores().items():
        reason = reason.when(coalesce(value < 0, lit(True)), f"bad_{name}")
    reason = reason.when(col("known").isNull(), "unknown_opponent")
    reason = reason.when(col("away_team") == col("team"), "plays_itself")
    return joined.select(*listings.columns, reason.alias("reason"))


def split_valid_listings(validated: DataFrame) -> Screened:
    """Split listings into valid, typed matches and rejects that keep their raw values."""
    parsed = validated.filter(isnull("reason")).withColumns(
        {
            "home_team": col("team"),
            "kickoff_at": kickoff_time("kickoff"),
            **parse_scores(),
        }
    )
    return Screened(
        parsed.select(
            *MATCH_KEY,
            "away_team",
            "kickoff_at",
            *SCORE_COLUMNS,
            _winner().alias("winner"),
        ),
        validated.filter(isnotnull("reason")),
    )


def played_matches(fixtures: DataFrame) -> DataFrame:
    """Return one row per valid home listing of a played match, ignoring the away listing."""
    return split_valid_listings(validate_listings(fixtures)).rows


def appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, one from each team's perspective."""

    def build_appearance(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team").alias("team"),
            col(f"{opponent_side}_team").alias("opponent"),
            lit(side == "home").alias("at_home"),
            col(f"goals_{side}").alias("goals_for"),
            col(f"goals_{opponent_side}").alias("goals_against"),
            col(f"xgoals_{side}").alias("xg_for"),
            col(f"xgoals_{opponent_side}").alias("xg_against"),
        )

    return matches.select(
        "*",
        inline(
            array(build_appearance("home", "away"), build_appearance("away", "home"))
        ),
    )


def join_home_and_away(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Left-join stats keyed by team and ``kickoff_at`` to matches, as ``home_*`` and ``away_*``."""
    stat_columns = [
        name for name in team_stats.columns if name not in (*TEAM, "kickoff_at")
    ]
    for side in ("home", "away"):
        prefixed = team_stats.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("team", *stat_columns)}
        )
        joined = matches.join(
            prefixed, ["league", f"{side}_team", "kickoff_at"], "left"
        )
        matches = joined.select(
            *matches.columns, *(f"{side}_{name}" for name in stat_columns)
        )
    return matches


def _winner() -> Column:
    home = col("goals_home")
    away = col("goals_away")
    return when(home > away, "h").when(home < away, "a").otherwise("d")
