"""Approximate aggregations over the match logs using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    percentile_approx,
    substring_index,
    when,
    xxhash64,
)

from touchline.functions.football import expected_total
from touchline.sources.tables import PLAYER_MATCHES

QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# These give a quantile rank error of at most 1/2,000 and a 0.8% standard error in distinct counts.
QUANTILE_ACCURACY = 2_000
HLL_PRECISION_BITS = 14


def estimate_output_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate quantiles of xG + xA per appearance for each league."""
    valid_logs = logs.filter(expected_total().isNotNull())
    estimates = percentile_approx("output", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        PLAYER_MATCHES.distinct(valid_logs, "league", expected_total().alias("output"))
        .groupBy("league")
        .agg(
            count("*").alias("appearances"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_monthly_player_sketches(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of player IDs for each league and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("player_id"), HLL_PRECISION_BITS)
    month = substring_index("match_date", "-", 2)
    return logs.groupBy("league", month.alias("match_month")).agg(
        sketch.alias("sketch")
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct player counts per league and month, per league, and overall."""
    grain = when(isnull("league"), "all").when(isnull("match_month"), "league")
    return (
        sketches.rollup("league", "match_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("players"))
        .select(
            grain.otherwise("month").alias("grain"), "league", "match_month", "players"
        )
        .fillna("all")
    )
