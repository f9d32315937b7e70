"""Streams that maintain team and player form, tolerating out-of-order and duplicate matches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery

from touchline.form import players, teams
from touchline.functions.aggregates import strict_sum
from touchline.functions.dates import as_date
from touchline.operators.copies import top_n_distinct
from touchline.sources.tables import PLAYER_MATCHES, TEAM, TEAM_PAST_MATCHES
from touchline.streaming.sink import StreamSink

TEAM_FORM_TABLE = "live_team_form"
PLAYER_FORM_TABLE = "live_player_form"

_SUM_COLUMNS = ("xg", "xa", "goals", "assists")


def start_team_form_stream(
    history: DataFrame, sink: StreamSink, num_matches: int = teams.FORM_MATCHES
) -> StreamingQuery:
    """Maintain each team's ratings over its latest matches by ``match_seq``."""
    match_stream = history.select(*TEAM_PAST_MATCHES.key, "h_a", "xg", "xga", "xpts")
    return _start_latest_matches_stream(
        match_stream,
        sink,
        TEAM_FORM_TABLE,
        TEAM,
        [desc("match_seq")],
        num_matches,
        teams.form_over,
    )


def start_player_form_stream(
    match_logs: DataFrame, sink: StreamSink, num_matches: int = players.FORM_MATCHES
) -> StreamingQuery:
    """Maintain every player's totals over their latest matches by date, with no shortlist filter."""
    match_date = as_date("match_date").alias("match_date")
    match_stream = match_logs.select(
        *PLAYER_MATCHES.key, match_date, "minutes_played", *_SUM_COLUMNS
    )
    latest_first = [desc("match_date"), col("match_seq")]
    return _start_latest_matches_stream(
        match_stream,
        sink,
        PLAYER_FORM_TABLE,
        ["player_id"],
        latest_first,
        num_matches,
        _aggregate_player_totals,
    )


def _aggregate_player_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("player_id").agg(
        count("*").alias("matches"),
        strict_sum("minutes_played").alias("total_minutes_played"),
        *(strict_sum(column).alias(column) for column in _SUM_COLUMNS),
        (strict_sum("xg") + strict_sum("xa")).alias("xtotal"),
        F.min("match_date").alias("oldest_match"),
        F.max("match_date").alias("latest_match"),
    )


def _start_latest_matches_stream(
    match_stream: DataFrame,
    sink: StreamSink,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[Column],
    num_matches: int,
    summarise: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Maintain each group's latest matches in ``<name>_matches`` and their summary in ``name``.

    A match evicted from the latest ``num_matches`` can never re-enter, so no other state is needed.
    """
    matches_table = sink.warehouse.keyed_table(f"{name}_matches", keys).start_empty(
        match_stream.schema
    )
    summary_table = sink.warehouse.keyed_table(name, keys).start_empty(
        summarise(matches_table.read()).schema
    )

    def process_batch(batch: DataFrame, _: str) -> None:
        def merge_matches(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(batch)
            return top_n_distinct(
                combined, [*keys, "match_seq"], keys, order_by, num_matches
            )

        matches_table.rewrite(batch, merge_matches)
        summary_table.replace_groups(
            batch.select(*keys), summarise(matches_table.read_groups(batch))
        )

    return sink.for_each_batch(match_stream, name, process_batch)
