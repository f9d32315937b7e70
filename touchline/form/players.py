"""Player shortlists and recent form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from touchline.functions.aggregates import collect_ordered_list, strict_sum
from touchline.functions.dates import (
    TimestampLike,
    as_date,
    days_since,
    as_timestamp_ntz,
)
from touchline.functions.football import expected_total, match_opponent, per_game
from touchline.functions.text import malformed_fields, number
from touchline.operators.copies import (
    estimate_size,
    is_small_table,
    spread,
    top_n_distinct,
)
from touchline.operators.joins import prefilter
from touchline.session import get_parallelism, get_target_rows_per_task
from touchline.sources.scratch import materialize
from touchline.sources.screened import Screened
from touchline.sources.tables import (
    PLAYER,
    PLAYER_MATCHES,
    SEASON_PLAYERS,
    TEAM_ROSTERS,
)

# Season shortlist: over 3 games and over 0.2 xG + xA per game, with a six-match form window.
REGULAR_GAMES_THRESHOLD = 3
SHORTLIST_PER_GAME_THRESHOLD = 0.2
FORM_MATCHES = 6

# Roster shortlist: over 4 xG + xA in the season, with a five-match form window.
ROSTER_SHORTLIST_THRESHOLD = 4.0
ROSTER_FORM_MATCHES = 5

MATCH_METRICS = (
    "minutes_played",
    "xg",
    "xa",
    "goals",
    "assists",
    "key_passes",
    "shots",
)

# Player attributes that come from the shortlist rather than the match log.
IDENTITY_COLUMNS = [*PLAYER, "player_name", "team"]


def filter_regular_players(
    players: DataFrame, games_threshold: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    return players.filter(col("games") > games_threshold)


def on_season_shortlist(
    games_threshold: int = REGULAR_GAMES_THRESHOLD,
    per_game_threshold: float = SHORTLIST_PER_GAME_THRESHOLD,
) -> Column:
    return (col("games") > games_threshold) & (
        per_game(expected_total()) > per_game_threshold
    )


def on_roster_shortlist(threshold: float = ROSTER_SHORTLIST_THRESHOLD) -> Column:
    return col("xtotal") > threshold


def season_shortlist(
    players: DataFrame,
    games_threshold: int = REGULAR_GAMES_THRESHOLD,
    per_game_threshold: float = SHORTLIST_PER_GAME_THRESHOLD,
) -> DataFrame:
    """Return players strictly above the thresholds for both games played and xG + xA per game."""
    eligible = players.filter(on_season_shortlist(games_threshold, per_game_threshold))
    team = col("team_title").alias("team")
    return SEASON_PLAYERS.distinct(eligible, "player_name", team, "games")


def with_roster_totals(rosters: DataFrame) -> DataFrame:
    """Parse the ``xg`` and ``xa`` strings (null if malformed) and add ``xtotal``."""
    return rosters.withColumns(_roster_figures()).withColumn("xtotal", expected_total())


def roster_totals(rosters: DataFrame) -> Screened:
    """Return parsed roster rows with a non-null ``xtotal``, and malformed rows as rejects."""
    malformed = rosters.filter(F.size(malformed_fields(_roster_figures())) > 0)
    parsed = with_roster_totals(rosters).filter(isnotnull("xtotal"))
    return Screened(parsed, TEAM_ROSTERS.distinct(malformed))


def _roster_figures() -> dict[str, Column]:
    return {name: number(name) for name in ("xg", "xa")}


def roster_shortlist(
    rosters: DataFrame, threshold: float = ROSTER_SHORTLIST_THRESHOLD
) -> DataFrame:
    """Return the parsed roster rows whose season ``xtotal`` is strictly above ``threshold``."""
    eligible = rosters.filter(on_roster_shortlist(threshold))
    return TEAM_ROSTERS.distinct(
        eligible, "player_name", "xg", "xa", "xtotal", "goals", "assists"
    )


def date_order() -> list[Column]:
    """Return chronological sort keys for a log; within a ``day``, a lower ``match_seq`` is later."""
    return [col("day"), -col("match_seq")]


def get_latest_entries(
    logs: DataFrame, matches: int = FORM_MATCHES, players: DataFrame | None = None
) -> DataFrame:
    """Return each player's first ``matches`` entries by ``match_seq``, regardless of league or date.

    If ``players`` is given, other players' logs are filtered out first when that needs no shuffle.
    """
    all_entries = entries = PLAYER_MATCHES.narrow(
        logs, "match_date", "h_team", "a_team", *MATCH_METRICS
    )
    if players is not None:
        player_ids = players.select("player_id")
        is_small = is_small_table(player_ids)
        entries = (
            all_entries.join(player_ids, "player_id", "left_semi")
            if is_small
            else prefilter(all_entries, player_ids)
        )
    spark = logs.sparkSession
    size = estimate_size(all_entries, ["player_id"])
    if not size.oversized and size.rows > get_target_rows_per_task(
        spark
    ) * get_parallelism(spark):
        entries = _prune_log_entries(entries, matches, size.rows)
    return top_n_distinct(
        entries,
        PLAYER_MATCHES.key,
        ["player_id"],
        ["match_seq"],
        matches,
        whole=all_entries,
        size=size,
    )


def _prune_log_entries(entries: DataFrame, matches: int, row_count: int) -> DataFrame:
    """Keep at least the first ``matches`` positions of each log, plus its tail if they have a gap.

    A scan task buffers all of its output when writing to a shuffle with many partitions. Gaps are
    therefore detected from the keys alone, and unneeded tails are dropped before shuffling full rows.
    """
    in_tail = col("match_seq") >= matches
    player_hash = xxhash64("player_id")
    # Positions 64 apart share a bit, so gap detection can give false positives but no false negatives.
    position_bit = call_function("shiftleft", lit(1).cast("long"), col("match_seq"))
    has_gap = bit_count(bit_or(when(~in_tail, position_bit).otherwise(0))) < matches
    required_tail_keys = (
        spread(entries.select(*PLAYER_MATCHES.key), ["player_id"], row_count)
        .groupBy("player_id")
        .agg((has_gap & bool_or(in_tail)).alias("needed"))
        .filter("needed")
        .select(player_hash.alias("_tail"))
    )
    # Entries outside the tail get the sentinel key 0, which always passes the filter.
    filter_keys = materialize(required_tail_keys).union(
        entries.sparkSession.range(1, numPartitions=1)
    )
    keyed = entries.withColumn("_tail", when(in_tail, player_hash).otherwise(0))
    return prefilter(keyed, filter_keys).drop("_tail")


def as_recent_matches(df: DataFrame, matches: int | None) -> DataFrame:
    """Project shortlist rows joined with log entries to the ``player_recent_matches`` schema.

    ``number_of_matches`` is the requested window size, not the player's actual match count.
    """
    return df.select(
        *PLAYER,
        "match_seq",
        "player_name",
        "team",
        lit(matches).cast("bigint").alias("number_of_matches"),
        "match_date",
        "h_team",
        "a_team",
        *MATCH_METRICS,
        match_opponent().alias("team_played_against"),
    )


def recent_matches(
    shortlist: DataFrame, logs: DataFrame, matches: int = FORM_MATCHES
) -> DataFrame:
    entries = get_latest_entries(logs, matches, shortlist)
    return as_recent_matches(
        shortlist.select(IDENTITY_COLUMNS).join(entries, "player_id"), matches
    )


def aggregate_player_totals(recent_entries: DataFrame) -> DataFrame:
    """Aggregate each player's recent matches, excluding players with a null name or team."""
    sum_columns = ("xg", "xa", "key_passes", "shots", "goals", "assists")
    return (
        recent_entries.filter(col("player_name").isNotNull() & col("team").isNotNull())
        .groupBy(*IDENTITY_COLUMNS, "number_of_matches")
        .agg(
            strict_sum("minutes_played").alias("total_minutes_played"),
            avg("minutes_played").alias("avg_minutes_played"),
            *(strict_sum(name).alias(name) for name in sum_columns),
            collect_ordered_list("team_played_against", "match_seq").alias(
                "team_played_against"
            ),
            sort_array(collect_list("match_date"), asc=False).alias("date_played"),
            F.min(as_date("match_date")).cast("string").alias("oldest_match"),
            as_timestamp_ntz(F.max(as_date("match_date"))).alias("latest_match"),
        )
    )


def player_form(recent_entries: DataFrame, as_of: TimestampLike) -> DataFrame:
    return aggregate_player_totals(recent_entries).withColumns(
        {
            "days_since_last_match": days_since("latest_match", as_of),
            "xtotal": expected_total(),
        }
    )
