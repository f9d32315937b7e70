"""Idempotency and recovery tests: rerunning or restarting a pipeline must yield the same tables."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.support.pages import SITE, build_page
from tests.support.stops import SimulatedCrash, stop_before_storing
from tests.support.tables import RAW_TABLES, read_rows, write_table
from touchline.defaults import CRAWL_AS_OF
from touchline.form.schedule import SCHEDULE_TABLE
from touchline.plans import archive, jobs
from touchline.sources.screened import RejectedInputError
from touchline.sources.site import Site
from touchline.sources.tables import (
    PLAYER_MATCHES,
    SITE_PAGES,
    TEAM_PAST_MATCHES,
    SchemaMismatchError,
)
from touchline.sql_definitions import build_query


def test_restart_writes_only_unfinished_tables(spark, awkward_dir, warehouse):
    def refresh():
        return jobs.refresh_pages_to_picks(
            spark, awkward_dir, warehouse.root, run_id="monday"
        )

    for table_name in ("team_match_data", SCHEDULE_TABLE):
        with stop_before_storing(table_name), pytest.raises(SimulatedCrash):
            refresh()
        assert not warehouse.table(table_name).exists()
    committed = {
        name: warehouse.table(name).live_folders() for name in ("player", "team_form")
    }

    assert_same_rows(refresh(), jobs.refresh_pages_to_picks(spark, awkward_dir))
    assert committed == {
        name: warehouse.table(name).live_folders() for name in committed
    }


def test_new_run_overwrites_previous_output(spark, awkward_dir, empty_dir, warehouse):
    assert not jobs.run_ingestion(spark, awkward_dir, warehouse.root).isEmpty()
    assert not jobs.run_transformation(spark, warehouse, warehouse.root).isEmpty()
    assert jobs.run_ingestion(spark, empty_dir, warehouse.root, strict=True).isEmpty()
    assert jobs.run_transformation(
        spark, warehouse, warehouse.root, strict=True
    ).isEmpty()


def test_strict_ingestion_fails_before_replacing_a_table(spark, awkward_dir, warehouse):
    with pytest.raises(RejectedInputError, match="missing or rejected"):
        jobs.run_ingestion(spark, awkward_dir, warehouse.root, strict=True)
    assert (
        warehouse.table("page_rejects").exists()
        and not warehouse.table("player").exists()
    )


def test_raw_table_schemas_are_validated_before_any_write(spark, tmp_path, warehouse):
    for table in RAW_TABLES:
        write_table(tmp_path, table, [])
    path = TEAM_PAST_MATCHES.path(str(tmp_path))
    pq.write_table(
        pq.read_table(path).drop_columns("xg").rename_columns({"scored": "xg"}), path
    )
    with pytest.raises(
        SchemaMismatchError,
        match="xg should be double but is bigint; scored .* missing",
    ):
        jobs.run_transformation(spark, str(tmp_path), warehouse.root)
    assert not Path(warehouse.root).exists()


def test_site_and_season_are_configurable(spark, tmp_path):
    entry = dict.fromkeys("h_a xG xGA npxG npxGA scored missed xpts result".split())
    sides = {"h": None, "a": None}
    title = {"title": None}
    fixture = {"datetime": None, "isResult": None, "side": None, "h": title, "a": title}
    pages = {
        "http://mirror.example/league/X/": build_page(
            history={"1": {"title": "A B", "history": [entry]}}
        ),
        "http://mirror.example/team/A%20B/2021": build_page(
            fixtures=[fixture | {"goals": sides, "xG": sides}]
        ),
        f"{SITE}/league/Y/": build_page(
            history={"1": {"title": "C", "history": [entry]}}
        ),
    }
    fetches = (
        {
            "fetch_id": fetch_id,
            "url": url,
            "html": html,
            "http_status": 200,
            "fetched_at": CRAWL_AS_OF,
        }
        for fetch_id, (url, html) in enumerate(pages.items())
    )
    write_table(tmp_path, SITE_PAGES, fetches)
    summary_df = jobs.run_ingestion(
        spark, str(tmp_path), site=Site("http://mirror.example", "2021")
    )
    assert sorted(summary_df.collect()) == [
        ("team_match_data", "X", 1, 1),
        ("team_past_matches", "X", 1, 1),
    ]


def test_fixture_upsert_is_idempotent(spark, awkward_dir, warehouse):
    with stop_before_storing("team_match_data", skip=1), pytest.raises(SimulatedCrash):
        jobs.upsert_fixtures(spark, awkward_dir, warehouse.root)
    expected = collect_rows(
        connect_duckdb(awkward_dir).sql(build_query("upsert_fixtures"))
    )
    assert_same_rows(jobs.upsert_fixtures(spark, awkward_dir, warehouse.root), expected)
    rerun_df = jobs.upsert_fixtures(spark, awkward_dir, warehouse.root)
    assert_same_rows(rerun_df, (row | {"merge_action": "kept"} for row in expected))


def test_feed_upserts_into_ingested_fixtures(spark, awkward_dir, warehouse):
    jobs.run_ingestion(spark, awkward_dir, warehouse.root)
    connection = connect_duckdb(awkward_dir)
    connection.register(
        "team_match_data", warehouse.table("team_match_data").read().toArrow()
    )
    merged_df = jobs.upsert_fixtures(spark, awkward_dir, warehouse.root)
    assert_same_rows(merged_df, connection.sql(build_query("upsert_fixtures")))


def test_newer_crawl_updates_ingested_tables(spark, awkward_dir, tmp_path, warehouse):
    jobs.run_ingestion(spark, awkward_dir, warehouse.root)
    newer_fetches = [
        fetch | {"fetched_at": fetch["fetched_at"] + timedelta(days=9)}
        for fetch in read_rows(awkward_dir, SITE_PAGES)
        if fetch["url"].endswith("/league/Big/")
    ]
    for table in RAW_TABLES:
        write_table(tmp_path, table, newer_fetches if table is SITE_PAGES else [])

    players = jobs.merge_crawled_players(spark, str(tmp_path), warehouse.root).collect()
    actions = {(row.league == "Big", row.merge_action) for row in players}
    assert actions == {(True, "confirmed"), (False, "kept")}
    history = jobs.replace_crawled_history(
        spark, str(tmp_path), warehouse.root
    ).collect()
    origins = {(row.league == "Big", row.origin) for row in history}
    assert origins == {(True, "crawl"), (False, "stored")}


def test_overwriting_one_season_preserves_other_partitions(
    spark, awkward_dir, tmp_path, warehouse
):
    jobs.archive_player_matches(spark, awkward_dir, warehouse.root)
    table = warehouse.table("player_match_archive")
    before = {Path(folder).name: folder for folder in table.live_folders()}

    base_row = read_rows(awkward_dir, PLAYER_MATCHES)[0]
    match_dates = ["2023-05-31", "2023-06-01", "2024-05-31"]
    write_table(
        tmp_path,
        PLAYER_MATCHES,
        (base_row | {"match_date": date} for date in match_dates),
    )
    jobs.archive_player_matches(spark, str(tmp_path), warehouse.root, seasons=[2023])

    after = {Path(folder).name: folder for folder in table.live_folders()}
    assert [name for name in before if before[name] != after[name]] == ["season=2023"]
    rewritten_df = archive.read_archive(table, [2023])
    assert (
        sorted(str(row.match_date) for row in rewritten_df.collect()) == match_dates[1:]
    )
    assert all("season=2023" in file for file in rewritten_df.inputFiles())
