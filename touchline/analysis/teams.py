"""Team analytics derived from match results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.dates import month_start
from touchline.functions.ordering import highest_first
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup
from touchline.operators.ordered import distinct_in_order, with_row_numbers
from touchline.sources.scratch import materialize
from touchline.sources.tables import TEAM, TEAM_PAST_MATCHES

POINTS_FOR_A_WIN = 3


def league_table(history: DataFrame) -> DataFrame:
    """Compute league standings, ranked by points (``place``) and expected points (``xpts_place``)."""
    scored = col("scored")
    conceded = col("missed")
    has_result = scored.isNotNull() & conceded.isNotNull()
    wins = count_if(scored > conceded)
    draws = count_if(scored == conceded)
    totals = materialize(
        TEAM_PAST_MATCHES.distinct(history, "scored", "missed", "xpts")
        .groupBy(TEAM)
        .agg(
            count_if(has_result).alias("played"),
            wins.alias("wins"),
            draws.alias("draws"),
            count_if(scored < conceded).alias("losses"),
            sum_or_zero(when(has_result, scored)).alias("goals_for"),
            sum_or_zero(when(has_result, conceded)).alias("goals_against"),
            (POINTS_FOR_A_WIN * wins + draws).alias("points"),
            sum_or_zero(when(has_result, col("xpts"))).alias("xpts"),
        )
    )
    goal_deficit = col("goals_against") - col("goals_for")
    sort_orders = {
        "place": [-col("points"), goal_deficit, -col("goals_for"), "team"],
        "xpts_place": [highest_first("xpts"), "team"],
    }
    return with_row_numbers(totals, ["league"], sort_orders)


def result_streaks(history: DataFrame) -> DataFrame:
    """Compute each team's longest and current winning, unbeaten and clean sheet streaks."""
    conditions = {
        "wins": col("scored") > col("missed"),
        "unbeaten": col("scored") >= col("missed"),
        "clean_sheets": col("missed") == 0,
    }
    flags = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    matches = TEAM_PAST_MATCHES.narrow(history, *flags)
    matches, oldest_first = distinct_in_order(matches, TEAM, ["match_seq"])
    # Gaps and islands: the running count of matches that fail a condition identifies the streak.
    with_streak_ids = oldest_first.with_sums(
        matches, {f"{name}_run": 1 - col(name) for name in conditions}
    )
    streak_structs = (
        struct(
            lit(name).alias("test"),
            col(f"{name}_run").alias("run"),
            col(name).alias("hit"),
        )
        for name in conditions
    )
    streaks = (
        with_streak_ids.select(*TEAM, inline(array(*streak_structs)))
        .groupBy(*TEAM, "test", "run")
        .agg(F.sum("hit").alias("length"))
    )
    streak_ids = {name: when(col("test") == name, col("run")) for name in conditions}
    streak_lengths = {
        name: when(col("test") == name, col("length")) for name in conditions
    }
    return streaks.groupBy(TEAM).agg(
        *(F.max(streak_lengths[name]).alias(f"longest_{name}") for name in conditions),
        *(
            max_by("length", streak_ids[name]).alias(f"current_{name}")
            for name in conditions
        ),
    )


def home_advantage(played: DataFrame) -> DataFrame:
    """Compare home and away expected goals per league and month, per league, and overall."""
    grain = (
        when(grouping("league") == 1, "all")
        .when(grouping("month_start") == 1, "league")
        .otherwise("month")
    )
    rolled_up = (
        played.withColumn("month_start", month_start("kickoff_at"))
        .rollup("league", "month_start")
        .agg(
            grain.alias("grain"),
            count("*").alias("matches"),
            avg("xgoals_home").alias("avg_home_xg"),
            avg("xgoals_away").alias("avg_away_xg"),
            try_divide(avg("xgoals_home"), avg("xgoals_away")).alias("home_ratio"),
            avg((col("winner") == "h").cast("double")).alias("home_win_share"),
        )
    )
    return rolled_up.select("grain", *rolled_up.drop("grain").columns)


def comparable_groups(
    fixtures: DataFrame, played: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Group teams into connected components, linked by played matches or shared players.

    Each group is labelled with its minimum (league, team) key and includes team and league counts.
    """
    node = struct(*TEAM)
    match_edges = played.select(
        struct("league", col("home_team").alias("team")).alias("a"),
        struct("league", col("away_team").alias("team")).alias("b"),
    )
    # Linking a player's teams to the one with the minimum key gives the same components as all pairs.
    min_team = rosters.groupBy("player_id").agg(F.min(node).alias("b"))
    player_edges = lookup(
        rosters.select("player_id", node.alias("a")), min_team, ["player_id"]
    )
    labels = connected_components(
        match_edges.unionByName(player_edges.drop("player_id"))
    )

    teams = fixtures.select(TEAM).union(rosters.select(TEAM)).distinct()
    members = materialize(
        teams.withColumn("node", node)
        .join(labels, "node", "left")
        .select(*TEAM, coalesce("component", "node").alias("component"))
    )
    groups = (
        members.groupBy("component", "league")
        .agg(F.min("team").alias("team"), count("*").alias("teams"))
        .groupBy("component")
        .agg(
            F.min(node)["league"].alias("group_league"),
            F.min(node)["team"].alias("group_team"),
            F.sum("teams").alias("group_teams"),
            count("*").alias("group_leagues"),
        )
    )
    return lookup(members, groups, ["component"]).drop("component")
