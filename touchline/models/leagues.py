"""Utilities for running an iterative solver per league.

A typical league has a few hundred pairings, so thousands of leagues are solved in parallel, one per
``applyInPandas`` group, after a single shuffle. Oversized leagues are detected by an initial row
count and solved with distributed joins, using the same iterations and stopping criterion.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from touchline.form.matches import SCORE_COLUMNS
from touchline.operators.joins import fits_broadcast, lookup
from touchline.session import group_rows, get_parallelism, register_pickle_by_value
from touchline.sources.scratch import materialize

register_pickle_by_value(__name__)

PAIRING_KEYS = ["league", "home_team", "away_team"]


def aggregate_pairings(played_matches: DataFrame) -> DataFrame:
    """Return one row per home/away pairing, with its ``meetings`` count and summed scores."""
    return played_matches.groupBy(PAIRING_KEYS).agg(
        count("*").alias("meetings"),
        *(F.sum(col(name).cast("double")).alias(name) for name in SCORE_COLUMNS),
    )


def group_by_league(rows: DataFrame) -> GroupedData:
    """Group by league across all cores. Spark's size-based partitioning would use only a few."""
    return rows.repartition(get_parallelism(rows.sparkSession), "league").groupBy(
        "league"
    )


def solve_per_league(
    rows: DataFrame,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    distributed_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``local_solver`` on each league that fits in a task, ``distributed_solver`` on the rest."""
    rows = materialize(rows)
    row_counts = rows.groupBy("league").count()
    oversized = row_counts.where(col("count") > group_rows(rows.sparkSession)).select(
        "league"
    )
    if oversized.isEmpty():
        return group_by_league(rows).applyInPandas(local_solver, schema)

    oversized = materialize(oversized)
    oversized = broadcast(oversized) if fits_broadcast(oversized) else oversized
    small_league_rows = lookup(rows, oversized, ["league"], "left_anti")
    oversized_results = distributed_solver(
        lookup(rows, oversized, ["league"], "left_semi")
    )
    return (
        group_by_league(small_league_rows)
        .applyInPandas(local_solver, schema)
        .unionByName(oversized_results)
    )


class League:
    """One league's pairings held in a task's memory, with teams indexed from 0."""

    def __init__(self, rows: pd.DataFrame):
        team_names = np.concatenate([rows["home_team"], rows["away_team"]])
        self.teams, team_indices = np.unique(team_names, return_inverse=True)
        self.name = rows["league"].iat[0]
        self.home, self.away = np.split(team_indices, 2)
        self.meetings = rows["meetings"].to_numpy()

    def per_team(self, home_values: np.ndarray, away_values: np.ndarray) -> np.ndarray:
        """Sum ``home_values`` over each team's home pairings and ``away_values`` over its away ones."""
        num_teams = len(self.teams)
        return np.bincount(self.home, home_values, num_teams) + np.bincount(
            self.away, away_values, num_teams
        )

    def table(self, **columns: np.ndarray | float) -> pd.DataFrame:
        match_counts = self.per_team(self.meetings, self.meetings).astype(np.int64)
        return pd.DataFrame(
            {
                "league": self.name,
                "team": self.teams,
                "matches": match_counts,
                **columns,
            }
        )
