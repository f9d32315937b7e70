"""End-to-end tests comparing the page jobs with a sequential reference implementation."""

from collections import defaultdict

import pyarrow as pa
import pytest

from tests.support import pages
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.support.pages import ReferenceCrawl, parse_page_url, team_url, drop_keys
from tests.support.tables import read_rows, write_table
from touchline.ingest import steps
from touchline.plans import jobs as plans
from touchline.quality import jobs as quality
from touchline.sources.tables import SEASON_PLAYERS, SITE_PAGES, TEAM_PAST_MATCHES
from touchline.sql_definitions import build_query
from touchline.streaming import jobs as streaming


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def plain(data_dir) -> ReferenceCrawl:
    return ReferenceCrawl(read_rows(data_dir, SITE_PAGES))


def read_rejects(warehouse, table_name: str) -> list[tuple]:
    return sorted(tuple(row) for row in warehouse.table(table_name).read().collect())


def run_report_sql(data_dir: str, report_name: str, **inputs: list[dict]) -> list[dict]:
    """Run a report's SQL definition in DuckDB over crawled rows, as of the end of the crawl."""
    connection = connect_duckdb(data_dir)
    connection.sql("CREATE VIEW crawl_end AS SELECT TIMESTAMP '2025-02-08 12:00:00'")
    for input_name, rows in inputs.items():
        connection.register(f"crawled_{input_name}", pa.Table.from_pylist(rows))
    overrides = {input_name: f"crawled_{input_name}" for input_name in inputs}
    rows = collect_rows(
        connection.sql(build_query(report_name, as_of="crawl_end", **overrides))
    )
    assert rows, "the data gives this report nothing to show"
    return rows


def test_flatten_nested(spark, data_dir, plain):
    expected = [
        drop_keys(row, "team", "seq", "updated_at")
        | {"url": url, "fixture_seq": row["seq"]}
        for url in plain.current
        if parse_page_url(url)[0] == "team"
        for row in plain.load(url, "fixtures")
    ]
    assert_same_rows(steps.flatten_nested(spark, data_dir), expected)


def test_page_quarantine(spark, data_dir, plain, warehouse):
    for url in plain.current:
        for name, (kind, _) in pages.PAYLOAD_LOCATIONS.items():
            if kind == parse_page_url(url)[0]:
                plain.load(url, name, 6 if name == "matches" else None)
    expected = [
        {
            "url": url,
            "script_index": index,
            "kind": parse_page_url(url)[0],
            "reason": reason,
        }
        | {name: plain.current[url][name] for name in ("fetch_id", "html")}
        for url, index, reason in plain.rejects
    ]
    result_df = quality.page_quarantine(spark, data_dir, warehouse.root)
    assert_same_rows(result_df, (drop_keys(row, "html") for row in expected))
    assert_same_rows(warehouse.table("page_quarantine").read(), expected)


def test_payload_field_drift(spark, data_dir, plain):
    json_types = {
        str: "string",
        pages.RawJsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    occurrences = defaultdict(list)
    for fetch in plain.successful:
        for name, (kind, _) in pages.PAYLOAD_LOCATIONS.items():
            try:
                records = (
                    pages.parse_raw_records(fetch, name)
                    if kind == parse_page_url(fetch["url"])[0]
                    else []
                )
            except pages.PayloadRejectedError:
                continue
            for _, _, record in records:
                for key, value in record.items():
                    occurrences[name, key, json_types.get(type(value), "null")].append(
                        pages.fetch_order(fetch)
                    )
    expected = (
        {
            "payload_name": name,
            "field_name": key,
            "json_type": json_type,
            "records": len(fetches),
        }
        | {
            "fetches": len(set(fetches)),
            "first_seen": min(fetches)[0],
            "last_seen": max(fetches)[0],
        }
        for (name, key, json_type), fetches in occurrences.items()
    )
    assert_same_rows(quality.payload_field_drift(spark, data_dir), expected)


def test_run_ingestion(spark, data_dir, plain, warehouse):
    expected_tables = {
        "player": (plain.players(), "player_id"),
        "player_recent_matches": (
            plain.recent_matches(plain.shortlist(), 6),
            "player_id",
        ),
        "team_past_matches": (plain.history(), "team"),
        "team_match_data": (plain.fixtures(), "team"),
    }
    entity_keys = defaultdict(list)
    for name, (rows, key_column) in expected_tables.items():
        for row in rows:
            entity_keys[name, row["league"]].append(row[key_column])
    expected_summary = (
        {
            "table_name": name,
            "league": league,
            "row_count": len(keys),
            "entities": len(set(keys)),
        }
        for (name, league), keys in entity_keys.items()
    )
    assert_same_rows(
        plans.run_ingestion(spark, data_dir, warehouse.root), expected_summary
    )
    for name, (rows, _) in expected_tables.items():
        assert_same_rows(warehouse.table(name).read(), rows)
    assert read_rejects(warehouse, "page_rejects") == sorted(plain.rejects)


def test_merge_crawled_players(spark, data_dir, plain, warehouse):
    stored = {
        (row["league"], row["player_id"]): row
        for row in read_rows(data_dir, SEASON_PLAYERS)
    }
    expected = {key: row | {"merge_action": "kept"} for key, row in stored.items()}
    for row in plain.players():
        key = row["league"], row["player_id"]
        if key not in stored:
            expected[key] = row | {"merge_action": "inserted"}
        elif row["updated_at"] > stored[key]["updated_at"]:
            is_unchanged = drop_keys(row, "updated_at") == drop_keys(
                stored[key], "updated_at"
            )
            expected[key] = row | {
                "merge_action": "confirmed" if is_unchanged else "updated"
            }
    assert_same_rows(
        plans.merge_crawled_players(spark, data_dir, warehouse.root), expected.values()
    )

    rerun_df = plans.merge_crawled_players(spark, data_dir, warehouse.root)
    assert_same_rows(
        rerun_df, (row | {"merge_action": "kept"} for row in expected.values())
    )


def test_replace_crawled_history(spark, data_dir, plain, warehouse):
    stored = list(
        {
            tuple(row.items()): row for row in read_rows(data_dir, TEAM_PAST_MATCHES)
        }.values()
    )
    crawl_times = {row["league"]: row["updated_at"] for row in plain.history()}
    stale_leagues = {
        league
        for league, crawled_at in crawl_times.items()
        if all(
            row["updated_at"] < crawled_at for row in stored if row["league"] == league
        )
    }
    expected = [
        row | {"origin": "crawl"}
        for row in plain.history()
        if row["league"] in stale_leagues
    ]
    expected += [
        row | {"origin": "stored"}
        for row in stored
        if row["league"] not in stale_leagues
    ]
    for _ in range(2):
        assert_same_rows(
            plans.replace_crawled_history(spark, data_dir, warehouse.root), expected
        )


def test_player_total_changes(spark, data_dir, plain):
    metrics = ("games", "minutes_played", "goals", "assists", "xg", "xa")
    expected = []
    for league, snapshots in plain.snapshots().items():
        totals = [
            {p["player_id"]: {m: p[m] for m in metrics} for p in rows}
            for _, rows in snapshots
        ]
        for (fetch, _), previous, current in zip(snapshots[1:], totals, totals[1:]):
            for player_id in previous.keys() | current.keys():
                before, after = previous.get(player_id, {}), current.get(player_id, {})
                change_kind = (
                    "changed" if before and after else "added" if after else "removed"
                )
                if before != after:
                    expected.append(
                        {
                            "league": league,
                            "player_id": player_id,
                            "change_kind": change_kind,
                        }
                        | {name: fetch[name] for name in ("fetch_id", "fetched_at")}
                        | {
                            m: round(after.get(m, 0) - before.get(m, 0), 6)
                            for m in metrics
                        }
                    )
    assert expected
    assert_same_rows(plans.player_total_changes(spark, data_dir), expected)


def test_stream_page_ingest(spark, data_dir, plain):
    latest_valid_rows = [
        row for snapshots in plain.snapshots().values() for row in snapshots[-1][1]
    ]
    assert_same_rows(streaming.stream_page_ingest(spark, data_dir), latest_valid_rows)
