"""Elo ratings, updated once a week from that week's results."""

from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    stack,
    unix_date,
    when,
)

from touchline.functions.dates import week_start
from touchline.models.leagues import PAIRING_KEYS, League, solve_per_league
from touchline.operators.joins import lookup
from touchline.session import register_pickle_by_value
from touchline.sources.scratch import IterationCheckpointer, materialize
from touchline.sources.tables import TEAM

register_pickle_by_value(__name__)

START_RATING = 1500.0
HOME_ADVANTAGE = 60.0
SCALE = 400.0
K_FACTOR = 20.0

_SCHEMA = (
    "league string, team string, matches bigint, rating double, peak_rating double"
)

Values = TypeVar("Values", np.ndarray, Column)


def elo_ratings(played_matches: DataFrame) -> DataFrame:
    """Return each team's final rating and its peak over the initial and end-of-week ratings."""
    score = (
        when(col("winner") == "h", 1.0).when(col("winner") == "d", 0.5).otherwise(0.0)
    )
    weekly_results = played_matches.groupBy(
        *PAIRING_KEYS, unix_date(week_start("kickoff_at")).alias("week")
    ).agg(count("*").alias("meetings"), F.sum(score).alias("home_score"))
    return solve_per_league(weekly_results, _solve_local, _SCHEMA, _solve_distributed)


def _home_rating_delta(
    home_rating: Values, away_rating: Values, meetings: Values, home_score: Values
) -> Values:
    expected_score = 1 / (
        1 + 10 ** ((away_rating - home_rating - HOME_ADVANTAGE) / SCALE)
    )
    return K_FACTOR * (home_score - meetings * expected_score)


def _solve_local(rows: pd.DataFrame) -> pd.DataFrame:
    league = League(rows)
    scores = rows["home_score"].to_numpy()
    weeks = rows["week"].to_numpy()
    ratings = np.full(len(league.teams), START_RATING)
    peak_ratings = ratings.copy()
    for week in np.unique(weeks):
        in_week = weeks == week
        home = league.home[in_week]
        away = league.away[in_week]
        delta = _home_rating_delta(
            ratings[home], ratings[away], league.meetings[in_week], scores[in_week]
        )
        np.add.at(ratings, home, delta)
        np.add.at(ratings, away, -delta)
        peak_ratings = np.maximum(peak_ratings, ratings)
    return league.table(rating=ratings, peak_rating=peak_ratings)


def _solve_distributed(rows: DataFrame) -> DataFrame:
    weekly_results = materialize(rows.hint("rebalance", "week"), "week")
    teams = weekly_results.select(
        "league", explode(array("home_team", "away_team")).alias("team"), "meetings"
    )
    checkpointer = IterationCheckpointer()
    ratings = checkpointer.advance(
        teams.groupBy(TEAM)
        .agg(F.sum("meetings").alias("matches"))
        .withColumns({"rating": lit(START_RATING), "peak_rating": lit(START_RATING)})
    )
    # Safe to collect: the number of distinct weeks is bounded by the date range.
    for (week,) in sorted(weekly_results.select("week").distinct().collect()):
        ratings = checkpointer.advance(
            _apply_weekly_update(ratings, weekly_results.where(col("week") == week))
        )
    return ratings


def _apply_weekly_update(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        prior_ratings = ratings.select(*TEAM, "rating").toDF(
            "league", f"{side}_team", side
        )
        matches = lookup(matches, prior_ratings, ["league", f"{side}_team"])
    delta = _home_rating_delta(*map(col, ("home", "away", "meetings", "home_score")))
    stacked_deltas = stack(lit(2), "home_team", delta, "away_team", -delta).alias(
        "team", "gain"
    )
    team_deltas = (
        matches.select("league", stacked_deltas)
        .groupBy(TEAM)
        .agg(F.sum("gain").alias("gain"))
    )
    return (
        ratings.join(team_deltas, TEAM, "left")
        .withColumn("rating", col("rating") + coalesce("gain", lit(0.0)))
        .withColumn("peak_rating", greatest("peak_rating", "rating"))
        .drop("gain")
    )
