"""Team performance with and without each player."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from touchline.functions.dates import as_date
from touchline.operators.copies import (
    SizeEstimate,
    distinct_by_group,
    estimate_size,
    spread,
)
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, TEAM, TEAM_MATCH_DATES, TEAM_PAST_MATCHES

_MEMBER_KEY = [*TEAM, "player_id"]
_PERIOD_COLUMNS = ["joined_at", "left_at"]


def build_club_periods(spells: DataFrame) -> DataFrame:
    """Build non-overlapping club membership periods, ``[joined_at, left_at)``, for each player.

    Where spells overlap, the latest ``joined_at`` takes precedence, then the highest ``spell_id``.
    """
    # Deduplicate spells with the same dates first, so the date range bounds the rows per player.
    top_spell = F.max(struct("joined_at", "spell_id", *TEAM)).alias("claim")
    distinct_spells = distinct_by_group(
        spells.filter(isnotnull("player_id")), ["player_id"]
    )
    candidates = distinct_spells.groupBy("player_id", *_PERIOD_COLUMNS).agg(top_spell)
    player_window = Window.partitionBy("player_id")
    overlaps_next = _period_contains(
        lead("joined_at").over(player_window.orderBy("joined_at"))
    )
    candidates = candidates.withColumn("overlaps", overlaps_next)
    candidates = materialize(
        candidates.withColumn("overlaps", count_if("overlaps").over(player_window) > 0)
    )
    non_overlapping = candidates.filter(
        ~col("overlaps") & _period_contains(col("joined_at"))
    ).drop("overlaps")
    periods = non_overlapping.unionByName(
        _resolve_overlaps(candidates.filter("overlaps"))
    )
    return periods.select("player_id", "claim.league", "claim.team", *_PERIOD_COLUMNS)


def _resolve_overlaps(spells: DataFrame) -> DataFrame:
    """Split each player's spells at every boundary and keep the top-priority spell per interval."""
    boundaries = spells.select(
        "player_id", explode(array("joined_at", "left_at")).alias("start")
    )
    player_window = Window.partitionBy("player_id").orderBy("start")
    periods = (
        boundaries.dropna()
        .distinct()
        .withColumn("end", lead("start").over(player_window))
    )
    return (
        lookup(spells, periods, ["player_id"])
        .filter(_period_contains(col("start")))
        .groupBy(
            "player_id", col("start").alias("joined_at"), col("end").alias("left_at")
        )
        .agg(F.max("claim").alias("claim"))
    )


def absence_impact(
    history: DataFrame, match_dates: DataFrame, spells: DataFrame, logs: DataFrame
) -> DataFrame:
    """Aggregate a team's matches during each player's membership, split by whether they played.

    The player-match join is far larger than either input, so its output is aggregated in the same
    task and recomputed when needed again, rather than shuffled or materialized.
    """
    team_sizes = [
        estimate_size(table, TEAM) for table in (history, match_dates, spells)
    ]
    has_team_skew = any(size.oversized for size in team_sizes)
    log_size = estimate_size(logs, PLAYER)
    row_count = sum(size.rows for size in (*team_sizes, log_size))

    def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Shuffle once for all steps that use ``keys``, unless a team is too large for one task."""
        return df if has_team_skew else spread(df, keys, row_count)

    # Deduplicate the match dates one stage earlier to reduce peak memory in the join tasks.
    match_key = list(TEAM_PAST_MATCHES.key)
    matches = TEAM_PAST_MATCHES.distinct(
        repartition_unless_skewed(history, match_key), "xg", "xga"
    ).join(
        TEAM_MATCH_DATES.distinct(repartition_unless_skewed(match_dates, TEAM)),
        match_key,
    )
    matches = repartition_unless_skewed(materialize(matches), TEAM)
    memberships = _join_days_played(
        build_club_periods(spells), _collect_days_played(logs, log_size)
    )

    def join_matches(periods: DataFrame) -> DataFrame:
        joined = (
            lookup(periods, matches, TEAM)
            if has_team_skew
            else periods.join(matches, TEAM)
        )
        return joined.filter(_period_contains(col("kickoff_at")))

    all_periods = collect_list(struct(*_PERIOD_COLUMNS)).over(
        Window.partitionBy(_MEMBER_KEY)
    )
    played = coalesce(array_contains("days", as_date("kickoff_at")), lit(False))
    conditions = {"with": col("played"), "without": ~col("played")}
    totals = materialize(
        join_matches(
            repartition_unless_skewed(memberships, TEAM).withColumn(
                "periods", all_periods
            )
        )
        .withColumn("played", played)
        .groupBy(*_MEMBER_KEY, "periods")
        .agg(
            *(
                count_if(condition).alias(f"matches_{suffix}")
                for suffix, condition in conditions.items()
            ),
            *(
                avg(when(condition, col(metric))).alias(f"{metric}_{suffix}")
                for suffix, condition in conditions.items()
                for metric in ("xg", "xga")
            ),
            F.max(when(col("played"), col("match_seq"))).alias("last_played"),
            F.max("match_seq").alias("last_match"),
        )
    )
    # Rejoin only players who missed matches after their last appearance, carrying their totals
    # through as grouping columns.
    output_columns = totals.drop("periods", "last_played", "last_match").columns
    missed_since_last_played = isnotnull("last_played") & (
        col("last_match") > col("last_played")
    )
    absent_players = totals.filter(missed_since_last_played).select(
        *output_columns, "last_played", inline("periods")
    )
    absence_streaks = (
        join_matches(repartition_unless_skewed(absent_players, TEAM))
        .filter(col("match_seq") > col("last_played"))
        .groupBy(output_columns)
        .agg(count("*").alias("missed_in_a_row"))
    )
    default_streak = when(isnull("last_played"), col("matches_without")).otherwise(0)
    other_players = totals.filter(~missed_since_last_played).select(
        *output_columns, default_streak.alias("missed_in_a_row")
    )
    return other_players.unionByName(absence_streaks)


def _collect_days_played(logs: DataFrame, size: SizeEstimate) -> DataFrame:
    """Collect the distinct match dates per league and player into ``days``.

    The array size is bounded by the number of calendar days the logs cover.
    """
    days = distinct_by_group(
        logs.select(*PLAYER, as_date("match_date").alias("day")), PLAYER, size
    )
    return days.groupBy(PLAYER).agg(collect_set("day").alias("days"))


def _join_days_played(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Join ``days`` to the club periods, keeping only players with logs in at least one league.

    ``days`` is null if the player has no logs in the period's league.
    """
    # The date range bounds the rows per player on both sides, so ``days`` can keep its partitioning.
    joined = materialize(periods.join(days, PLAYER, "full"))
    with_logs = joined.filter(isnotnull("days"))
    with_other_league_logs = lookup(
        joined.filter(isnull("days")), with_logs, ["player_id"], "left_semi"
    )
    return with_logs.filter(isnotnull("joined_at")).unionByName(with_other_league_logs)


def _period_contains(timestamp: Column) -> Column:
    return (col("joined_at") <= timestamp) & (
        isnull("left_at") | (timestamp < col("left_at"))
    )
