"""Player performance relative to peers, teams, opponents and previous seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.dates import season_of
from touchline.functions.football import expected_total, per_90, player_role
from touchline.functions.ordering import comparable, highest_first
from touchline.operators.copies import distinct_by_group
from touchline.operators.joins import lookup
from touchline.operators.ordered import GroupOrder
from touchline.sources.scratch import materialize
from touchline.sources.tables import (
    PLAYER,
    PLAYER_MATCHES,
    SEASON_PLAYERS,
    TEAM,
    TEAM_ROSTERS,
)

# Per-90 rates are unreliable with less than five full matches of playing time.
MIN_REGULAR_MINUTES = 450

CORE_SHARE = 0.5


def filter_by_min_minutes(
    players: DataFrame, min_minutes: int = MIN_REGULAR_MINUTES
) -> DataFrame:
    return players.filter(col("minutes_played") >= min_minutes)


def per_90_percentiles(players: DataFrame) -> DataFrame:
    """Compute each regular player's league and global percentiles of xG + xA per 90 minutes.

    A percentile is the fraction of regular players in the same role with an equal or lower rate.
    """
    rates = materialize(
        SEASON_PLAYERS.distinct(
            filter_by_min_minutes(players).filter(col("positions").isNotNull()),
            player_role().alias("player_role"),
            per_90(expected_total()).alias("xtotal_per_90"),
        ).withColumn("level", comparable("xtotal_per_90"))
    )
    scopes = {
        "league_percentile": ["league", "player_role"],
        "world_percentile": ["player_role"],
    }
    with_percentiles = rates
    for name, group_keys in scopes.items():
        rate_counts = rates.groupBy(*group_keys, "level").count()
        percentiles = (
            GroupOrder(rate_counts, group_keys, ["level"])
            .with_sums(rate_counts, {"reached": col("count")}, {"peers": col("count")})
            .select(*group_keys, "level", (col("reached") / col("peers")).alias(name))
        )
        with_percentiles = lookup(with_percentiles, percentiles, [*group_keys, "level"])
    return with_percentiles.select(*PLAYER, "player_role", "xtotal_per_90", *scopes)


def compute_attack_shares(
    roster_totals: DataFrame, core_share: float = CORE_SHARE
) -> DataFrame:
    """Compute each player's share of their team's xG + xA.

    ``is_core`` flags the smallest set of players whose combined share reaches ``core_share``.
    """
    totals = materialize(TEAM_ROSTERS.distinct(roster_totals, "xtotal"))
    xtotal = col("xtotal")
    running_total = col("so_far")
    ranked = GroupOrder(totals, TEAM, [highest_first(xtotal), "player_id"]).with_sums(
        totals, {"place": lit(1), "so_far": xtotal}, {"team_total": xtotal}
    )
    team_total = when(col("team_total") > 0, col("team_total"))
    is_core = comparable((running_total - xtotal) / team_total) < core_share
    return ranked.select(
        *totals.columns,
        (xtotal / team_total).alias("team_share"),
        col("place").cast("int"),
        (running_total / team_total).alias("running_share"),
        coalesce(is_core, lit(False)).alias("is_core"),
    )


def compute_conceded_by_role(season_logs: DataFrame, players: DataFrame) -> DataFrame:
    """Sum the xG, xA, shots and goals conceded by each team, grouped by opposing player role."""
    metrics = ("xg", "xa", "shots", "goals")
    role = coalesce(player_role(), lit("unknown")).alias("player_role")
    is_home = col("team_title") == col("h_team")
    is_away = col("team_title") == col("a_team")
    defending_team = when(is_home, col("a_team")).otherwise(col("h_team"))
    appearances = PLAYER_MATCHES.narrow(
        season_logs, "league", "h_team", "a_team", *metrics
    )
    conceded = (
        distinct_by_group(appearances, PLAYER)
        .join(SEASON_PLAYERS.distinct(players, "team_title", role), PLAYER)
        .filter(is_home != is_away)
        .groupBy("league", defending_team.alias("team"), "player_role")
        .agg(
            count("*").alias("appearances"),
            *(sum_or_zero(name).alias(f"{name}_conceded") for name in metrics),
        )
    )
    total_xg_conceded = F.sum("xg_conceded").over(Window.partitionBy(TEAM))
    return conceded.withColumn("xg_share", try_divide("xg_conceded", total_xg_conceded))


def finishing_by_season(logs: DataFrame) -> DataFrame:
    """Compute goals / xG per player and season, with previous-season and career-to-date ratios."""
    valid_logs = logs.filter(col("goals").isNotNull() & col("xg").isNotNull())
    season = season_of("match_date").alias("season")
    season_totals = (
        distinct_by_group(
            PLAYER_MATCHES.narrow(valid_logs, season, "goals", "xg"), ["player_id"]
        )
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("matches"),
            F.sum("goals").alias("goals"),
            F.sum("xg").alias("xg"),
        )
        .withColumn("finishing", try_divide("goals", "xg"))
    )
    career_window = Window.partitionBy("player_id").orderBy("season")
    return season_totals.withColumns(
        {
            "career_finishing": try_divide(
                F.sum("goals").over(career_window), F.sum("xg").over(career_window)
            ),
            "previous_finishing": F.max("finishing").over(
                career_window.rangeBetween(-1, -1)
            ),
        }
    )
