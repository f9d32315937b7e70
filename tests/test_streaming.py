"""Streaming output must not depend on arrival order, micro-batch boundaries or restarts."""

import shutil
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support.compare import connect_duckdb, collect_rows
from tests.support.pages import SITE, ReferenceCrawl, build_page
from tests.support.tables import RAW_TABLES, append_file, read_rows
from touchline.sources.tables import (
    FIXTURE_UPDATES,
    PLAYER_MATCHES,
    SITE_PAGES,
    TEAM_PAST_MATCHES,
    RawTable,
)
from touchline.sql_definitions import build_query
from touchline.streaming import crawl, jobs
from touchline.streaming.sink import StreamSink

# Maps each job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_page_ingest": (SITE_PAGES, "live_player_loads"),
    "stream_crawl_health": (SITE_PAGES, "crawl_health"),
    "stream_crawl_outages": (SITE_PAGES, "crawl_outages"),
    "stream_team_form": (TEAM_PAST_MATCHES, "live_team_form"),
    "stream_player_form": (PLAYER_MATCHES, "live_player_form"),
    "stream_fixture_upsert": (FIXTURE_UPDATES, "team_match_data"),
    "stream_live_picks": (FIXTURE_UPDATES, "live_picks"),
    "stream_result_confirmation": (FIXTURE_UPDATES, "result_confirmations"),
    "stream_result_surprises": (FIXTURE_UPDATES, None),
}

NOON = datetime(2025, 1, 20, 12)


def expected_rows(job_name: str, data_dir: str) -> list[dict]:
    if job_name == "stream_page_ingest":
        snapshots = ReferenceCrawl(read_rows(data_dir, SITE_PAGES)).snapshots()
        return [
            row
            for league_snapshots in snapshots.values()
            for row in league_snapshots[-1][1]
        ]
    return collect_rows(connect_duckdb(data_dir).sql(build_query(job_name)))


def prepare_three_batches(
    source_dir: str, target_dir: Path, stream_table: RawTable
) -> Callable[[int], None]:
    """Copy the static tables and return a function that appends one of three streaming batches."""
    for table in RAW_TABLES:
        if table is not stream_table:
            shutil.copy(table.path(source_dir), target_dir)
    return lambda batch_index: append_file(
        target_dir, stream_table, read_rows(source_dir, stream_table)[batch_index::3]
    )


def delete_last_commit(output_dir: str) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    (commits_dir,) = Path(output_dir).glob("_checkpoints/*/commits")
    last_commit = max(file.name for file in commits_dir.glob("[0-9]*"))
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_late_failure_merges_two_outages_in_running_stream(spark, tmp_path, warehouse):
    def append_failures(*minutes: int) -> None:
        timestamps = {minute: NOON + timedelta(minutes=minute) for minute in minutes}
        append_file(
            tmp_path,
            SITE_PAGES,
            (
                {"fetch_id": n, "url": SITE, "fetched_at": t}
                for n, t in timestamps.items()
            ),
        )

    def get_failure_counts() -> list[int]:
        query.processAllAvailable()
        return sorted(
            row.failures
            for row in warehouse.table(crawl.CRAWL_OUTAGES_TABLE).read().collect()
        )

    append_failures(0, 60, 91)
    query = crawl.start_outages_stream(
        SITE_PAGES.stream(spark, str(tmp_path)),
        StreamSink(warehouse, "50 milliseconds"),
    )
    try:
        assert get_failure_counts() == [1, 1, 1]
        append_failures(30)
        assert get_failure_counts() == [1, 3]
    finally:
        query.stop()


def test_only_newer_valid_page_replaces_league_snapshot(spark, tmp_path, warehouse):
    keys = "player_name games time goals xG assists xA shots key_passes yellow_cards red_cards"
    player = dict.fromkeys(f"{keys} position team_title xGChain xGBuildup".split(), "1")

    def ingest_and_get_player_ids(hour: int, payload) -> list[str]:
        fetch = {"fetch_id": hour, "url": f"{SITE}/league/X/", "http_status": 200}
        append_file(
            tmp_path,
            SITE_PAGES,
            [
                fetch
                | {
                    "html": build_page(players=payload),
                    "fetched_at": NOON.replace(hour=hour),
                }
            ],
        )
        players_df = jobs.stream_page_ingest(spark, str(tmp_path), warehouse.root)
        return [row.player_id for row in players_df.collect()]

    assert ingest_and_get_player_ids(1, [player | {"id": "first"}]) == ["first"]
    # Deliberately malformed JSON payload.
    assert ingest_and_get_player_ids(9, "[{") == ["first"]
    assert ingest_and_get_player_ids(5, []) == []
    assert ingest_and_get_player_ids(3, [player | {"id": "late"}]) == []
    quarantined_df = (
        warehouse.table("live_player_rejects").read().select("fetch_id", "reason")
    )
    assert quarantined_df.collect() == [(9, "bad_json")]


def test_stream_does_not_modify_caller_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    stream_conf = FIXTURE_UPDATES.stream(spark, awkward_dir).sparkSession.conf
    assert "RocksDB" in stream_conf.get("spark.sql.streaming.stateStore.providerClass")
    assert (
        stream_conf.get("spark.sql.shuffle.partitions") == "3"
        and spark.conf.getAll == original_conf
    )
