"""Streams that reconcile results from the fixture change feed and flag xG outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.football import by_side
from touchline.functions.ordering import comparable
from touchline.functions.text import number
from touchline.operators.joins import join_to_stream
from touchline.operators.ordered import GroupOrder
from touchline.sources.tables import TEAM
from touchline.sources.warehouse import Warehouse
from touchline.streaming.sink import StreamSink

CONFIRMATIONS_TABLE = "result_confirmations"
SURPRISES_TABLE = "result_surprises"

CONFIRMATION_WINDOW_MINUTES = 60
SURPRISE_XG_THRESHOLD = 1.0

_REPORT_COLUMNS = ["update_id", *TEAM, "fixture_seq"]
_SURPRISE_SCHEMA = """update_id bigint, league string, team string, fixture_seq int, xg double,
    usual_xg double, direction string"""


def extract_result_reports(updates: DataFrame) -> DataFrame:
    """Return the reported results, with ``match`` and ``score`` serialised as JSON grouping keys.

    Away reports with an incomplete match key are dropped, as they cannot match any home report.
    """
    match_key = array("league", "kickoff", "home_team", "away_team")
    score = array("goals_home", "goals_away")
    is_valid_away = (col("side") == "a") & forall(match_key, isnotnull)
    return updates.filter(
        col("is_result") & ((col("side") == "h") | is_valid_away)
    ).select(
        *_REPORT_COLUMNS,
        "side",
        "updated_at",
        to_json(match_key).alias("match"),
        when(forall(score, isnotnull), to_json(score)).alias("score"),
    )


def count_confirmations(
    reports: DataFrame, window_minutes: int = CONFIRMATION_WINDOW_MINUTES
) -> DataFrame:
    """For each home report, count the away reports of the same match within ``window_minutes``.

    To avoid a range join, this computes a running count of away reports and subtracts its value at
    the start of each home report's window from its value at the end. One timeline per match counts
    all away reports (``mirrors``), and one per match and score counts those that agree.
    """
    tolerance = make_dt_interval(mins=lit(window_minutes))
    updated_at = col("updated_at")

    def make_event(time: Column, sign: int) -> Column:
        return struct(time.alias("time"), lit(sign).alias("sign"))

    events = by_side(
        array(
            make_event(updated_at - tolerance, -1),
            make_event(updated_at + tolerance, 1),
        ),
        array(make_event(updated_at, 0)),
    )
    timelines = reports.withColumn(
        "timeline", explode(array_compact(array(lit("any"), "score")))
    ).select(*_REPORT_COLUMNS, "match", "timeline", inline(events))
    # Bounds are inclusive: on ties, an away report sorts after a window's start and before its end.
    running_counts = GroupOrder(
        timelines, ["match", "timeline"], ["time", "sign", "update_id"]
    ).with_sums(timelines, {"so_far": (col("sign") == 0).cast("int")})
    signed_count = col("sign") * col("so_far")
    is_any_score = col("timeline") == "any"
    away_count, agreeing_count = (
        sum_or_zero(when(condition, signed_count))
        for condition in (is_any_score, ~is_any_score)
    )
    verdict = when(agreeing_count > 0, "confirmed").when(away_count == 0, "unconfirmed")
    return (
        running_counts.filter(col("sign") != 0)
        .groupBy(*_REPORT_COLUMNS, "match")
        .agg(
            away_count.alias("mirrors"), verdict.otherwise("disputed").alias("verdict")
        )
    )


def start_confirmations_stream(updates: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain a verdict per home report, recomputed whenever a report for its match arrives."""
    report_stream = extract_result_reports(updates)
    reports_table = sink.warehouse.keyed_table("result_reports", ["match"]).start_empty(
        report_stream.schema
    )
    verdicts_table = sink.warehouse.keyed_table(CONFIRMATIONS_TABLE, ["match"])
    verdicts_table.start_empty(
        count_confirmations(reports_table.read().limit(0)).schema
    )

    def process_batch(batch: DataFrame, _: str) -> None:
        reports_table.rewrite(
            batch, lambda existing: existing.unionByName(batch).distinct()
        )
        verdicts_table.replace_groups(
            batch.select("match"), count_confirmations(reports_table.read_groups(batch))
        )

    return sink.for_each_batch(report_stream, CONFIRMATIONS_TABLE, process_batch)


def detect_surprises(
    updates: DataFrame, team_form: DataFrame, threshold: float = SURPRISE_XG_THRESHOLD
) -> DataFrame:
    """Return the results whose xG differs from the team's average by more than ``threshold``."""
    results = updates.filter(col("is_result") & col("side").isin("h", "a"))
    baseline = team_form.select(*TEAM, "avg_home_att", "avg_away_att")
    with_baseline = join_to_stream(
        results, baseline, TEAM, spread_by="update_id"
    ).select(
        *_REPORT_COLUMNS,
        number(by_side("xgoals_home", "xgoals_away")).alias("xg"),
        by_side("avg_home_att", "avg_away_att").alias("usual_xg"),
    )
    xg_diff = comparable(col("xg") - col("usual_xg"))
    return with_baseline.filter(F.abs(xg_diff) > threshold).withColumn(
        "direction", when(xg_diff > 0, "above").otherwise("below")
    )


def start_surprises_stream(
    updates: DataFrame, team_form: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Append deduplicated alerts through Spark's file sink. Only alert IDs are kept as state."""
    alerts = detect_surprises(updates, team_form).dropDuplicates(["update_id"])
    writer = alerts.writeStream.format("parquet").option(
        "path", f"{sink.warehouse.root}/{SURPRISES_TABLE}"
    )
    return sink.start(writer, SURPRISES_TABLE)


def read_surprises(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(_SURPRISE_SCHEMA).parquet(
        f"{warehouse.root}/{SURPRISES_TABLE}"
    )
