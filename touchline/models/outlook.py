"""Monte Carlo simulation of the rest of the season.

Each match's random generator is seeded from its match key, so both teams get the same results even
in different tasks. A league of any size can therefore be simulated in small buckets of teams. Only
each bucket's best and worst standings per simulation are then compared across the league.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.analysis.teams import POINTS_FOR_A_WIN
from touchline.form.matches import MATCH_KEY
from touchline.session import get_parallelism, register_pickle_by_value
from touchline.sources.scratch import materialize
from touchline.sources.tables import TEAM

register_pickle_by_value(__name__)

# Limits the standard error of an estimated probability to 0.0055.
NUM_SIMULATIONS = 8192
TEAMS_PER_TASK = 64
MATCHES_PER_ROW = 1024

_PLACE_KEYS = ["league", "place"]
# A standing is encoded as points * _MAX_PLACES - current place, so the highest finishes first.
_MAX_PLACES = 2**31


def season_outlook(
    table: DataFrame, odds: DataFrame, playouts: int = NUM_SIMULATIONS
) -> DataFrame:
    """Return each team's exact expected points and estimated first and last place probabilities."""
    team_odds = materialize(
        _odds_per_team(odds.filter(col("home_team") != col("away_team")))
    )
    remaining = team_odds.groupBy(TEAM).agg(
        count("*").alias("matches_left"), F.sum("gain").alias("gain")
    )
    teams = materialize(
        table.select(*TEAM, "points", "place").join(remaining, TEAM, "left").fillna(0)
    )

    standings = _simulate_standings(teams, team_odds, playouts)
    probabilities = (
        standings.select(
            "league", posexplode(array("first", "last")).alias("end", "standing")
        )
        .groupBy("league", pmod(-col("standing"), lit(_MAX_PLACES)).alias("place"))
        .agg(
            (count_if(col("end") == 0) / playouts).alias("p_first"),
            (count_if(col("end") == 1) / playouts).alias("p_last"),
        )
    )
    expected_points = (col("points") + col("gain")).alias("expected_points")
    outlook = teams.join(probabilities, _PLACE_KEYS, "left").fillna(0)
    return outlook.select(
        *TEAM, "points", "matches_left", expected_points, "p_first", "p_last"
    )


def _odds_per_team(odds: DataFrame) -> DataFrame:
    """Explode each match into one row per team, with outcome thresholds and expected points."""
    total = col("p_home") + col("p_draw") + col("p_away")

    def probability(outcome: str) -> Column:
        return coalesce(try_divide(f"p_{outcome}", total), lit(1 / 3))

    def build_team_struct(side: str) -> Column:
        return struct(
            col(f"{side}_team").alias("team"),
            lit(side == "home").alias("at_home"),
            (POINTS_FOR_A_WIN * probability(side) + probability("draw")).alias("gain"),
        )

    return odds.select(
        "league",
        shiftrightunsigned(xxhash64(*MATCH_KEY), 1).alias("seed"),
        probability("home").alias("home_below"),
        (1 - probability("away")).alias("away_from"),
        inline(array(build_team_struct("home"), build_team_struct("away"))),
    )


def _simulate_standings(
    teams: DataFrame, team_odds: DataFrame, playouts: int
) -> DataFrame:
    """Return the encoded ``first`` and ``last`` standings for each league and simulation."""
    match_bucket = pmod("seed", floor(col("matches_left") / MATCHES_PER_ROW) + 1)
    match = when(
        isnotnull("seed"), struct("seed", "at_home", "home_below", "away_from")
    )
    schedules = (
        teams.drop("gain")
        .join(team_odds, TEAM, "left")
        .groupBy(*_PLACE_KEYS, "points", match_bucket.alias("share"))
        .agg(collect_list(match).alias("matches"))
        .select(*_PLACE_KEYS, "points", "matches")
        .withColumn("few", floor(col("place") / TEAMS_PER_TASK))
    )
    schema = (
        schedules.drop("matches").withColumn("gains", lit(None).cast("binary")).schema
    )
    simulated = schedules.mapInArrow(
        partial(_simulate_batches, playouts=playouts), schema
    )
    return (
        simulated.repartition(get_parallelism(teams.sparkSession), "league", "few")
        .groupBy("league", "few")
        .applyInArrow(
            _first_and_last_standings,
            "league string, playout long, first long, last long",
        )
        .groupBy("league", "playout")
        .agg(F.max("first").alias("first"), F.min("last").alias("last"))
    )


def _simulate_batches(
    batches: Iterator[pa.RecordBatch], playouts: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``matches`` with the much larger simulated ``gains``, in chunks to limit memory."""
    for batch in batches:
        for start in range(0, len(batch), TEAMS_PER_TASK):
            chunk = batch.slice(start, TEAMS_PER_TASK)
            packed = [
                _simulate_points(matches, playouts).tobytes()
                for matches in chunk["matches"].to_pylist()
            ]
            yield chunk.drop_columns("matches").append_column(
                "gains", pa.array(packed, pa.binary())
            )


def _simulate_points(matches: list[dict], playouts: int) -> np.ndarray:
    points = np.zeros(playouts, np.int16)
    for match in matches:
        samples = np.random.default_rng(match["seed"]).random(playouts)
        home_wins = samples < match["home_below"]
        away_wins = samples >= match["away_from"]
        wins = home_wins if match["at_home"] else away_wins
        points += np.where(wins, POINTS_FOR_A_WIN, ~(home_wins | away_wins))
    return points


def _first_and_last_standings(rows: pa.Table) -> pa.Table:
    standings: dict[int, np.ndarray] = {}
    for row in rows.to_pylist():
        current = standings.get(
            row["place"], row["points"] * _MAX_PLACES - row["place"]
        )
        points_gained = np.frombuffer(row["gains"], np.int16).astype(np.int64)
        standings[row["place"]] = current + points_gained * _MAX_PLACES
    final = np.column_stack(list(standings.values()))
    key_columns = {
        "league": pa.repeat(rows["league"][0], len(final)),
        "playout": np.arange(len(final)),
    }
    return pa.table(
        key_columns | {"first": final.max(axis=1), "last": final.min(axis=1)}
    )
