"""A Poisson model of each league's goals (after Maher, "Modelling association football scores").

The logarithm of a side's mean is ``base + attack[team] + defence[opponent]``, plus ``home`` for
the home side. The fit maximises the log-likelihood less half the squared coefficients, which makes
it unique.

The method is Newton's, with each of its moves found by preconditioned conjugate gradients. A step
sums ``_terms`` over each coefficient's sides, takes ``_totals`` over the league, and ends in
``_advance``. These are written once, for arrays and columns alike; only the summing differs between
a task and a cluster.
"""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from touchline.form.matches import appearances
from touchline.models.leagues import League, pairings, solve_per_league
from touchline.operators.joins import fits_broadcast, lookup
from touchline.session import ship_with_tasks
from touchline.sources.scratch import Generations, partitioned
from touchline.sources.tables import TEAM

ship_with_tasks(__name__)

# A league has settled when no coefficient's slope exceeds this, apart from rounding in large sums.
TOLERANCE = 1e-8
MAX_STEPS = 10_000

_ROUNDING = 1e-12
# A move is made once it leaves this part of the slope, and is trusted up to this length.
_LEFT_OVER = 0.03
_LONGEST_MOVE = 1.0
# A coefficient, the move being worked out for it, and the next direction to improve that in.
_STATE = ("value", "move", "direction")
_FACTORS = {
    "base": "base_rate",
    "home": "home_factor",
    "attack": "attack_factor",
    "defence": "defence_factor",
}
_SCHEMA = "league string, team string, matches bigint, " + ", ".join(
    f"{name} double" for name in _FACTORS.values()
)

Values = Mapping[str, Any]


class _Functions(NamedTuple):
    exp: Callable
    abs: Callable
    sum: Callable
    max: Callable
    choose: Callable


_ON_ARRAYS = _Functions(np.exp, np.abs, np.sum, np.max, np.where)
_ON_COLUMNS = _Functions(
    F.exp, F.abs, F.sum, F.max, lambda if_, a, b: when(if_, a).otherwise(b)
)


def goal_factors(played: DataFrame) -> DataFrame:
    """Per team, e raised to each coefficient. A higher ``defence_factor`` is worse."""
    return solve_per_league(pairings(played), _in_one_task, _SCHEMA, _across_cluster)


def _terms(side: Values, f: _Functions) -> Values:
    """What a side adds to each of its coefficients, whose states are summed in it."""
    expected = side["meetings"] * f.exp(side["value"])
    return {
        "surplus": side["goals_for"] - expected,
        "expected": expected,
        "by_move": expected * side["move"],
        "by_direction": expected * side["direction"],
    }


def _derivatives(own: Values) -> tuple:
    """The slope now and after the move, the Hessian's diagonal, and Hessian times direction."""
    slope = own["surplus"] - own["value"]
    remaining = slope - own["by_move"] - own["move"]
    return slope, remaining, own["expected"] + 1, own["by_direction"] + own["direction"]


def _totals(own: Values, f: _Functions) -> Values:
    slope, remaining, curvature, bend = _derivatives(own)
    return {
        "settled": f.max(f.abs(slope) - _ROUNDING * curvature) < TOLERANCE,
        "ready": f.sum((remaining**2 - (_LEFT_OVER * slope) ** 2) / curvature) <= 0,
        "excess": f.max(f.abs(own["move"])) / _LONGEST_MOVE,
        "rise": f.sum(remaining * own["direction"]),
        "stiffness": f.sum(bend * own["direction"]),
        "remaining_bend": f.sum(remaining * bend / curvature),
        "bend_bend": f.sum(bend * bend / curvature),
    }


def _advance(own: Values, league: Values, f: _Functions) -> Values:
    """Make the move if it is ready, and otherwise improve it. A settled league stays as it is."""
    _, remaining, curvature, bend = _derivatives(own)
    stiffness = f.choose(league["stiffness"] > 0, league["stiffness"], 1.0)
    length = league["rise"] / stiffness
    memory = (length * league["bend_bend"] - league["remaining_bend"]) / stiffness
    turned = (remaining - length * bend) / curvature + memory * own["direction"]
    trusted = own["move"] / f.choose(league["excess"] > 1, league["excess"], 1.0)
    afresh = league["ready"] | league["settled"]
    return {
        "value": own["value"]
        + f.choose(league["ready"] & ~league["settled"], trusted, 0.0),
        "move": f.choose(afresh, 0.0, own["move"] + length * own["direction"]),
        "direction": f.choose(afresh, 0.0, turned),
    }


def _in_one_task(rows: pd.DataFrame) -> pd.DataFrame:
    league = League(rows)
    teams = len(league.teams)
    sides = {
        "goals_for": np.concatenate([rows["goals_home"], rows["goals_away"]]),
        "meetings": np.tile(league.meetings, 2),
    }

    def parts(coefficients: np.ndarray) -> list[np.ndarray]:
        return np.split(coefficients, [1, 2, 2 + teams])

    def per_side(coefficients: np.ndarray) -> np.ndarray:
        base, home, attack, defence = parts(coefficients)
        at_home = home + attack[league.home] + defence[league.away]
        return base + np.concatenate(
            [at_home, attack[league.away] + defence[league.home]]
        )

    def per_coefficient(values: np.ndarray) -> np.ndarray:
        at_home, away = values.reshape(2, -1)
        scoring = league.per_team(at_home, away)
        conceding = league.per_team(away, at_home)
        return np.concatenate([[values.sum(), at_home.sum()], scoring, conceding])

    fit = dict.fromkeys(_STATE, np.zeros(2 + 2 * teams))
    for _ in range(MAX_STEPS):
        terms = _terms(
            sides | {name: per_side(each) for name, each in fit.items()}, _ON_ARRAYS
        )
        own = fit | {name: per_coefficient(values) for name, values in terms.items()}
        totals = _totals(own, _ON_ARRAYS)
        if totals["settled"]:
            factors = (
                np.broadcast_to(np.exp(part), teams) for part in parts(fit["value"])
            )
            return league.table(**dict(zip(_FACTORS.values(), factors)))
        fit = _advance(own, totals, _ON_ARRAYS)
    raise RuntimeError(f"the goal model of {league.name} didn't converge")


def _across_cluster(rows: DataFrame) -> DataFrame:
    """The state has a row per ``kind`` of coefficient and team; a league's own two have no team."""
    all_sides = appearances(rows).select(
        *TEAM, "opponent", "at_home", "meetings", "goals_for"
    )
    few_leagues = fits_broadcast(rows.select("league").distinct())
    states = Generations()
    league_states = Generations()

    def with_league(many: DataFrame, leagues: DataFrame) -> DataFrame:
        return lookup(many, broadcast(leagues) if few_leagues else leagues, ["league"])

    with partitioned(all_sides, "league", "opponent") as sides:
        start = dict.fromkeys(_STATE, lit(0.0))
        fit = (
            _per_coefficient(sides).select(*TEAM, "kind").distinct().withColumns(start)
        )
        for _ in range(MAX_STEPS):
            own = states.advance(
                _with_summed_terms(fit, with_league(sides, _shared(fit)))
            )
            totals = _totals(_columns_of(own), _ON_COLUMNS)
            leagues = league_states.advance(own.groupBy("league").agg(*_named(totals)))
            step = _advance(_columns_of(own), _columns_of(leagues), _ON_COLUMNS)
            fit = with_league(own, leagues).select(*TEAM, "kind", *_named(step))
            if leagues.where(~col("settled")).isEmpty():
                teams = all_sides.groupBy(TEAM).agg(F.sum("meetings").alias("matches"))
                for kind in ("attack", "defence"):
                    teams = teams.join(_of_kind(fit, kind), TEAM)
                factors = (
                    F.exp(f"{kind}.value").alias(name)
                    for kind, name in _FACTORS.items()
                )
                return with_league(teams, _shared(fit)).select(
                    *TEAM, "matches", *factors
                )
    raise RuntimeError("the goal model of the largest leagues didn't converge")


def _with_summed_terms(fit: DataFrame, sides: DataFrame) -> DataFrame:
    defences = _of_kind(fit, "defence").withColumnRenamed("team", "opponent")
    sides = lookup(
        sides.join(defences, ["league", "opponent"]), _of_kind(fit, "attack"), TEAM
    )
    summed = {
        name: expr(
            f"base.{name} + if(at_home, home.{name}, 0) + attack.{name} + defence.{name}"
        )
        for name in _STATE
    }
    terms = _terms(_columns_of(sides) | summed, _ON_COLUMNS)
    return (
        _per_coefficient(sides.withColumns(terms))
        .select(*TEAM, "kind", *terms)
        .unionByName(fit, allowMissingColumns=True)
        .groupBy(*TEAM, "kind")
        .agg(*(F.sum(name).alias(name) for name in (*summed, *terms)))
    )


def _per_coefficient(sides: DataFrame) -> DataFrame:
    """Each side once for every coefficient in its mean."""
    each = sides.withColumn("kind", explode(lit(list(_FACTORS))))
    owner = expr("case kind when 'attack' then team when 'defence' then opponent end")
    return each.where("kind <> 'home' or at_home").withColumn("team", owner)


def _of_kind(fit: DataFrame, kind: str) -> DataFrame:
    """Joined by merging: a broadcast would take every team through the driver in every step."""
    own = fit.where(col("kind") == kind)
    return own.select(*TEAM, struct(*_STATE).alias(kind)).hint("merge")


def _shared(fit: DataFrame) -> DataFrame:
    """Each league's ``base`` and ``home``."""
    state = struct(*_STATE)
    kinds = (
        F.max(when(col("kind") == kind, state)).alias(kind) for kind in ("base", "home")
    )
    return fit.where(isnull("team")).groupBy("league").agg(*kinds)


def _columns_of(rows: DataFrame) -> dict[str, Any]:
    return {name: col(name) for name in rows.columns}


def _named(values: Values) -> list:
    return [value.alias(name) for name, value in values.items()]
