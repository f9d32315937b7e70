"""Attack and defence ratings from a team's latest matches. A higher defence rating is worse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, desc, lit, try_divide, when

from touchline.functions.aggregates import strict_sum
from touchline.operators.copies import top_n_distinct
from touchline.sources.tables import TEAM, TEAM_PAST_MATCHES

# Unweighted form covers six matches. Weighted form covers eight, and applies a weight of 1.3 to
# xG conceded at home and xG created away.
FORM_MATCHES = 6
WEIGHTED_FORM_MATCHES = 8
VENUE_WEIGHT = 1.3

VENUE_METRICS = (
    "attack_home",
    "attack_away",
    "defence_home",
    "defence_away",
    "matches_home",
    "matches_away",
)

FORM_COLUMNS = [
    *TEAM,
    *("xg", "xga", "xpts", *VENUE_METRICS),
    *("avg_home_att", "avg_away_att", "avg_home_def", "avg_away_def"),
    *("defending_rating", "attacking_rating"),
]

_VENUE_CODES = {"home": "h", "away": "a"}

Metrics = Mapping[str, Column] | DataFrame


def get_last_matches(history: DataFrame, matches: int = FORM_MATCHES) -> DataFrame:
    played = TEAM_PAST_MATCHES.narrow(history, "h_a", "xg", "xga", "xpts")
    return top_n_distinct(
        played, TEAM_PAST_MATCHES.key, TEAM, [desc("match_seq")], matches
    )


def split_by_venue(history: DataFrame) -> DataFrame:
    """Split metrics into home and away columns, using 0 where the venue differs or is unknown."""
    metrics = {"attack": col("xg"), "defence": col("xga"), "matches": lit(1)}
    return history.withColumns(
        {
            f"{name}_{venue}": when(col("h_a") == code, metric).otherwise(0)
            for name, metric in metrics.items()
            for venue, code in _VENUE_CODES.items()
        }
    )


def aggregate_team_totals(venue_metrics: DataFrame) -> DataFrame:
    metric_names = ("xg", "xga", "xpts", *VENUE_METRICS)
    return venue_metrics.groupBy(TEAM).agg(
        *(strict_sum(name).alias(name) for name in metric_names)
    )


def compute_venue_averages(totals: Metrics) -> dict[str, Column]:
    """Return average expected goals for and against by venue; null for a venue with no matches."""
    return {
        f"avg_{venue}_{suffix}": try_divide(
            totals[f"{name}_{venue}"], totals[f"matches_{venue}"]
        )
        for name, suffix in (("attack", "att"), ("defence", "def"))
        for venue in _VENUE_CODES
    }


def compute_ratings(averages: Metrics, weight: float = 1.0) -> dict[str, Column]:
    return {
        "defending_rating": weight * averages["avg_home_def"]
        + averages["avg_away_def"],
        "attacking_rating": weight * averages["avg_away_att"]
        + averages["avg_home_att"],
    }


def rolling_venue_averages(window: WindowSpec) -> dict[str, Column]:
    """Compute venue averages over a rolling window of ``split_by_venue`` rows."""
    return compute_venue_averages(
        {name: strict_sum(name, window) for name in VENUE_METRICS}
    )


def form_over(matches: DataFrame, weight: float = 1.0) -> DataFrame:
    """Compute totals, averages and ratings per team over all the given matches."""
    totals = aggregate_team_totals(split_by_venue(matches))
    averages = totals.withColumns(compute_venue_averages(totals))
    return averages.withColumns(compute_ratings(averages, weight))


def team_form(
    history: DataFrame, matches: int = FORM_MATCHES, weight: float = 1.0
) -> DataFrame:
    return form_over(get_last_matches(history, matches), weight)


def weighted_team_form(
    history: DataFrame,
    matches: int = WEIGHTED_FORM_MATCHES,
    weight: float = VENUE_WEIGHT,
) -> DataFrame:
    return team_form(history, matches, weight)
