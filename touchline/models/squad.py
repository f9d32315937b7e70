"""Exact optimisation of each league's fantasy squad."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from touchline.form.players import filter_regular_players
from touchline.functions.football import expected_total, per_game, player_role
from touchline.models.leagues import group_by_league
from touchline.operators.top import top_n
from touchline.session import register_pickle_by_value
from touchline.sources.tables import SEASON_PLAYERS

register_pickle_by_value(__name__)

# Fantasy rules: the number of players per role, and the maximum from one team.
POSITION_QUOTAS = {"GK": 2, "D": 5, "M": 5, "F": 3}
MAX_PLAYERS_PER_TEAM = 3

SQUAD_SIZE = sum(POSITION_QUOTAS.values())


def best_squads(players: DataFrame) -> DataFrame:
    """Return the squad with the highest total output per game for each league that can field one.

    Candidates are pruned to at most 60 per league, which bounds the search input without losing
    the optimum. A player ranked below three team-mates in the same role can always be replaced by
    one of them. So can a remaining player ranked below fifteen others in the role: each of the
    other fourteen squad members excludes at most one replacement, either by being that player or
    by filling that player's team quota.
    """
    eligible = filter_regular_players(players).where(
        ~col("team_title").contains(",") & player_role().isin(*POSITION_QUOTAS)
    )
    candidates = SEASON_PLAYERS.distinct(
        eligible,
        "team_title",
        player_role().alias("role"),
        per_game(expected_total()).alias("value"),
    )
    sort_order = [desc("value"), "player_id"]
    contenders = top_n(
        candidates, ["league", "team_title", "role"], sort_order, MAX_PLAYERS_PER_TEAM
    )
    contenders = top_n(contenders, ["league", "role"], sort_order, SQUAD_SIZE)
    squads = group_by_league(contenders).applyInPandas(
        _search, "league string, total_value double, player_ids array<string>"
    )
    return (
        candidates.groupBy("league")
        .agg(count("*").alias("candidates"))
        .join(squads, "league")
    )


def _search(contenders: pd.DataFrame) -> pd.DataFrame:
    """Find the optimal squad by dynamic programming over players sorted by team.

    A state is the number of players selected from the current team and in each role. Each state
    stores its best total and the corresponding selection as a bitmask over ``contenders``.
    """
    shape = (
        MAX_PLAYERS_PER_TEAM + 1,
        *(quota + 1 for quota in POSITION_QUOTAS.values()),
    )
    totals = np.full(shape, -np.inf)
    bitmasks = np.zeros(shape, dtype=np.uint64)
    totals.flat[0] = 0.0
    players = sorted(
        zip(*(contenders[c] for c in ("team_title", "player_id", "role", "value")))
    )
    for index, (team, _, role, value) in enumerate(players):
        increments = (True, *(role == position for position in POSITION_QUOTAS))
        source = tuple(
            slice(None, -1) if increment else slice(None) for increment in increments
        )
        target = tuple(
            slice(1, None) if increment else slice(None) for increment in increments
        )
        improves = totals[source] + value > totals[target]
        bitmasks[target] = np.where(
            improves, bitmasks[source] | np.uint64(1 << index), bitmasks[target]
        )
        totals[target] = np.where(improves, totals[source] + value, totals[target])
        if index + 1 == len(players) or players[index + 1][0] != team:
            best = totals.argmax(axis=0, keepdims=True)
            bitmasks[:1] = np.take_along_axis(bitmasks, best, axis=0)
            totals[:1], totals[1:] = np.take_along_axis(totals, best, axis=0), -np.inf

    final_state = (0, *POSITION_QUOTAS.values())
    if totals[final_state] == -np.inf:
        return pd.DataFrame()
    squad = sorted(
        row[1]
        for index, row in enumerate(players)
        if int(bitmasks[final_state]) >> index & 1
    )
    league = contenders["league"].iat[0]
    return pd.DataFrame(
        {
            "league": [league],
            "total_value": [totals[final_state]],
            "player_ids": [squad],
        }
    )
