"""Attack and defence ratings adjusted for opponent strength.

A team's attack rating is its expected goals, normalized by the league mean, divided by the sum of
its opponents' defence ratings. Defence is defined symmetrically. Each ratio is smoothed by adding
one average pseudo-match to the numerator and denominator, which stabilises teams with few matches.
The two ratings are updated alternately, starting from 1.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.form.matches import appearances
from touchline.models.leagues import League, aggregate_pairings, solve_per_league
from touchline.operators.joins import lookup
from touchline.session import register_pickle_by_value
from touchline.sources.scratch import IterationCheckpointer, materialize, partitioned
from touchline.sources.tables import TEAM

register_pickle_by_value(__name__)

ADJUSTMENT_ITERATIONS = 20

_SCHEMA = "league string, team string, matches bigint, attack double, defence double"


def adjusted_ratings(
    played_matches: DataFrame, adjustments: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Return ratings for each team that has played, excluding leagues with no expected goals."""
    if adjustments < 1:
        raise ValueError("at least one adjustment is needed")
    return solve_per_league(
        aggregate_pairings(played_matches),
        lambda rows: _solve_local(rows, adjustments),
        _SCHEMA,
        partial(_solve_distributed, adjustments=adjustments),
    )


def _solve_local(rows: pd.DataFrame, adjustments: int) -> pd.DataFrame:
    league = League(rows)
    home_xg = rows["xgoals_home"].to_numpy()
    away_xg = rows["xgoals_away"].to_numpy()
    mean_xg = (home_xg.sum() + away_xg.sum()) / (2 * league.meetings.sum())
    if mean_xg == 0:
        return pd.DataFrame()

    def sum_opponent_ratings(ratings: np.ndarray) -> np.ndarray:
        return league.per_team(
            league.meetings * ratings[league.away],
            league.meetings * ratings[league.home],
        )

    smoothed_xg_for = league.per_team(home_xg, away_xg) / mean_xg + 1
    smoothed_xg_against = league.per_team(away_xg, home_xg) / mean_xg + 1
    defence = np.ones(len(league.teams))
    for _ in range(adjustments):
        attack = smoothed_xg_for / (sum_opponent_ratings(defence) + 1)
        defence = smoothed_xg_against / (sum_opponent_ratings(attack) + 1)
    return league.table(attack=attack, defence=defence)


def _solve_distributed(rows: DataFrame, adjustments: int) -> DataFrame:
    sides = appearances(rows)
    league_means = sides.groupBy("league").agg(
        (F.sum("xg_for") / F.sum("meetings")).alias("mean")
    )
    team_totals = sides.groupBy(TEAM).agg(
        F.sum("xg_for").alias("made"), F.sum("xg_against").alias("conceded")
    )
    team_totals = lookup(
        team_totals, league_means.where(col("mean") > 0), ["league"]
    ).select(
        *TEAM,
        *((col(name) / col("mean") + 1).alias(name) for name in ("made", "conceded"))
    )
    # Denormalize team totals onto the pairings to avoid a join in every iteration.
    pairings = sides.select(*TEAM, "opponent", "meetings")
    pairings_with_totals = materialize(
        lookup(pairings, team_totals.hint("merge"), TEAM)
    )

    checkpointer = IterationCheckpointer()
    with partitioned(
        pairings_with_totals, "league", "opponent"
    ) as partitioned_pairings:
        defence = (
            pairings_with_totals.select(TEAM).distinct().withColumn("rating", lit(1.0))
        )
        for _ in range(adjustments):
            attack = checkpointer.advance(
                _adjust_for_opponents(partitioned_pairings, defence, "made")
            )
            defence = _adjust_for_opponents(partitioned_pairings, attack, "conceded")
    return attack.withColumnRenamed("rating", "attack").join(
        defence.select(*TEAM, col("rating").alias("defence")).hint("merge"), TEAM
    )


def _adjust_for_opponents(
    pairings: DataFrame, opponent_ratings: DataFrame, total_col: str
) -> DataFrame:
    opponents = opponent_ratings.select(
        "league", col("team").alias("opponent"), "rating"
    )
    rating_sum = F.sum(col("meetings") * col("rating"))
    # Use a sort-merge join: a broadcast would collect all ratings on the driver every iteration.
    return (
        pairings.join(opponents.hint("merge"), ["league", "opponent"])
        .groupBy(TEAM)
        .agg(
            F.sum("meetings").alias("matches"),
            (F.max(total_col) / (rating_sum + 1)).alias("rating"),
        )
    )
