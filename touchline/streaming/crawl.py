"""Streams over crawler fetches that ingest players and track crawl health and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    octet_length,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.dates import hour_start
from touchline.ingest.crawl import extract_player_rows
from touchline.ingest.pages import newest_fetch_first, fetch_succeeded
from touchline.ingest.payloads import PLAYERS, validate_payloads
from touchline.operators.top import top_n
from touchline.session import run_concurrently
from touchline.sources.scratch import staged
from touchline.sources.site import DEFAULT_SITE, HTTP_TOO_MANY_REQUESTS, Site
from touchline.streaming.sink import StreamSink

PLAYERS_TABLE = "live_player"
CRAWL_HEALTH_TABLE = "crawl_health"
CRAWL_OUTAGES_TABLE = "crawl_outages"

OUTAGE_GAP_MINUTES = 30


def start_players_stream(
    fetches: DataFrame, sink: StreamSink, site: Site = DEFAULT_SITE
) -> StreamingQuery:
    """Load each league's players from its latest valid page, and record invalid pages as rejects."""
    validated = validate_payloads(fetches.filter(fetch_succeeded()), [PLAYERS], site)
    validated = validated.withColumn("league", site.league())
    load_columns = ["league", "fetched_at", "fetch_id"]
    reject_columns = ["fetch_id", "url", "fetched_at", "reason"]

    def extract_players(pages: DataFrame) -> DataFrame:
        return extract_player_rows(pages, site).drop("fetch_id")

    keyed_table = sink.warehouse.keyed_table
    players_table = keyed_table(PLAYERS_TABLE, ["league"]).start_empty(
        extract_players(validated).schema
    )
    loads_table = keyed_table(f"{PLAYERS_TABLE}_loads", ["league"]).start_empty(
        validated.select(load_columns).schema
    )
    rejects_table = keyed_table(f"{PLAYERS_TABLE}_rejects", ["fetch_id"]).start_empty(
        validated.select(reject_columns).schema
    )

    def load_newer_pages(valid_pages: DataFrame) -> None:
        candidates = valid_pages.unionByName(
            loads_table.read_groups(valid_pages), allowMissingColumns=True
        )
        latest_fetches = top_n(candidates, ["league"], newest_fetch_first(), 1)
        with staged(latest_fetches.filter(isnotnull(PLAYERS.name))) as newer_pages:
            # Record the load last, so that an interrupted load is retried on replay.
            players_table.replace_groups(
                newer_pages.select("league"), extract_players(newer_pages)
            )
            loads_table.upsert(newer_pages.select(load_columns))

    def process_batch(batch: DataFrame, _: str) -> None:
        run_concurrently(
            sink.warehouse.spark,
            lambda: load_newer_pages(batch.filter(isnull("reason"))),
            lambda: rejects_table.upsert(
                batch.filter(isnotnull("reason")).select(reject_columns)
            ),
        )

    return sink.for_each_batch(validated, PLAYERS_TABLE, process_batch)


def start_health_stream(
    fetches: DataFrame, sink: StreamSink, site: Site = DEFAULT_SITE
) -> StreamingQuery:
    """Maintain hourly fetch counts per page kind. The state store holds only four rows per hour."""
    is_throttled = col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    hourly_metrics = fetches.groupBy(
        hour_start("fetched_at").alias("hour_start"), site.kind().alias("kind")
    ).agg(
        count("*").alias("fetches"),
        count_if(fetch_succeeded()).alias("succeeded"),
        count_if(is_throttled).alias("throttled"),
        count_if(~fetch_succeeded() & ~is_throttled).alias("failed"),
        sum_or_zero(octet_length("html")).alias("html_bytes"),
    )
    table = sink.warehouse.keyed_table(
        CRAWL_HEALTH_TABLE, ["hour_start", "kind"]
    ).start_empty(hourly_metrics.schema)
    return sink.for_each_batch(
        hourly_metrics, CRAWL_HEALTH_TABLE, lambda batch, _: table.upsert(batch)
    )


def start_outages_stream(
    fetches: DataFrame, sink: StreamSink, gap_minutes: int = OUTAGE_GAP_MINUTES
) -> StreamingQuery:
    """Maintain each URL's outages: sessions of failed fetches at most ``gap_minutes`` apart."""
    failures = fetches.filter(~fetch_succeeded()).select(
        "url",
        col("fetched_at").alias("first_failure"),
        col("fetched_at").alias("last_failure"),
        lit(1).cast("bigint").alias("failures"),
        col("http_status")
        .eqNullSafe(HTTP_TOO_MANY_REQUESTS)
        .cast("bigint")
        .alias("throttled"),
    )
    table = sink.warehouse.keyed_table(CRAWL_OUTAGES_TABLE, ["url"]).start_empty(
        failures.schema
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        # A replay would double-count failures, so the table stores the last applied batch's label.
        if table.label() != batch_label:
            table.rewrite(
                batch,
                lambda existing: merge_outages(existing.union(batch), gap_minutes),
                batch_label,
            )

    return sink.for_each_batch(failures, CRAWL_OUTAGES_TABLE, process_batch)


def merge_outages(
    outages: DataFrame, gap_minutes: int = OUTAGE_GAP_MINUTES
) -> DataFrame:
    """Merge each URL's outage intervals that overlap or are at most ``gap_minutes`` apart."""
    aggregates = (
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("failures").alias("failures"),
        F.sum("throttled").alias("throttled"),
    )
    # Outages that start in the same tumbling window always merge. Pre-aggregating them before the
    # shuffle limits skew: even the busiest URL has only one row per window.
    pre_aggregated = outages.groupBy(
        "url", window("first_failure", f"{gap_minutes} minutes")
    ).agg(*aggregates)
    url_window = Window.partitionBy("url").orderBy("first_failure")
    previous_end = F.max("last_failure").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_outage = col("first_failure") > previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        pre_aggregated.withColumn("begins", is_new_outage)
        .withColumn("outage", count_if("begins").over(url_window))
        .groupBy("url", "outage")
        .agg(*aggregates)
        .drop("outage")
    )
