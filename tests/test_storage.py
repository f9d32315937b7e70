import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    raise_error,
    sequence,
    when,
)

from tests.support.compare import assert_same_rows
from tests.support.pages import build_page
from touchline.plans import upkeep
from touchline.plans.fixture_feed import apply_updates, fixture_table
from touchline.sources import scratch
from touchline.sources.database import (
    Database,
    IncompleteExportError,
    JdbcPartitionSpec,
)
from touchline.sources.files import StoragePath
from touchline.sources.saved_pages import read_crawl_log, write_crawl_log
from touchline.sources.tables import SITE_PAGES, TEAM_MATCH_DATA


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def inject_task_failure(df):
    return df.filter(when(col("id") == 7, raise_error("task lost")).isNull())


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    table = warehouse.table("numbers")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.replace(spark.range(10).withColumn("old", lit("x")))
    table.replace(original_df.filter("id < 3").select("id", lit(1).alias("new")))
    assert table.read().columns == ["id", "new"] and ids(table.read()) == [0, 1, 2]
    assert ids(original_df) == list(range(10))
    assert ids(spark.read.parquet(*table.live_folders())) == [0, 1, 2]


def test_failed_write_preserves_existing_table(spark, warehouse):
    table = warehouse.keyed_table("numbers", ["id"]).start_from(spark.range(3))
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="task lost"):
            write(inject_task_failure(spark.range(10)))
        assert ids(table.read()) == [0, 1, 2]


def test_writer_deletes_only_its_own_unused_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr("touchline.sources.warehouse.GRACE_SECONDS", 0)
    previous_writer, table, folders = (
        warehouse.table("numbers"),
        warehouse.table("numbers"),
        [],
    )
    for writer in (previous_writer, table, table, table):
        writer.replace(spark.range(3))
        folders += writer.live_folders()
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_upsert_avoids_bucket_rewrite_and_lookup_prunes_buckets(
    spark, warehouse, tiny_tasks
):
    df = spark.range(100).withColumn("group", floor(col("id") / 10))
    table = warehouse.keyed_table("numbers", ["group"]).start_from(df)
    initial_folders = table.live_folders()
    assert (
        len(initial_folders) > 5
        and len(table.read_buckets(df.filter("id = 15")).inputFiles()) == 1
    )
    assert len(list(Path(table.folder).glob("data-*"))) == 1
    table.upsert(df.filter("id = 11"))
    assert ids(table.read()) == [*range(10), 11, *range(20, 100)]
    assert table.live_folders() == initial_folders
    assert ids(table.read_groups(df.filter("id = 15"))) == [11]

    table.replace_groups(df.select("group"), df.limit(0))
    assert table.start_from(df).read().isEmpty()


def test_small_update_batch_writes_only_changed_rows(spark, awkward_dir, warehouse):
    fixtures_df = (
        TEAM_MATCH_DATA.read(spark, awkward_dir)
        .limit(1)
        .withColumn("n", explode(sequence(lit(0), lit(59_999))))
        .withColumns(
            {"team": F.hex(col("n") % 2000), "fixture_seq": expr("int(n div 2000)")}
        )
    )
    table = fixture_table(warehouse, fixtures_df)
    initial_files = set(Path(table.folder).rglob("*.parquet"))
    update_columns = {
        "updated_at": expr("updated_at + interval 1 day"),
        "update_id": expr("bigint(n)"),
    }
    apply_updates(table, fixtures_df.filter("n % 3001 = 0").withColumns(update_columns))
    new_files = set(Path(table.folder).rglob("*.parquet")) - initial_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2 * 20
    assert table.read().agg(count("*"), count("update_id")).first() == (60_000, 20)


def test_accumulated_changes_are_compacted(spark, warehouse):
    table = warehouse.keyed_table("numbers", ["id"])
    table.start_from(spark.range(40).withColumn("value", lit(0)))
    expected = dict.fromkeys(range(40), 0)
    change_folder_counts = []
    for step in range(1, 7):
        keys_df = spark.range(2 * step, 2 * step + 3)
        updates_df = keys_df.filter(col("id") > 2 * step).withColumn("value", lit(step))
        table.replace_groups(keys_df, updates_df, label=f"step {step}")
        del expected[2 * step]
        expected |= {2 * step + 1: step, 2 * step + 2: step}
        assert sorted(warehouse.table("numbers").read().collect()) == sorted(
            expected.items()
        )
        assert table.label() == f"step {step}"
        change_folder_counts.append(len(table.change_folders()))
    assert change_folder_counts == [1, 1, 1, 2, 0, 1]


def test_folder_listing_reports_live_and_retired_folders(spark, warehouse):
    for row_count in (30, 40, 50):
        warehouse.table("numbers").replace(spark.range(row_count))
    states = [
        row.state for row in upkeep.stored_folders(spark, warehouse.root).collect()
    ]
    assert states == ["live", "retired", "retired"]

    warehouse.keyed_table("numbers", ["id"]).upsert(spark.range(50, 51))
    folders = upkeep.compact_tables(spark, warehouse.root).collect()
    (live_path,) = (row.path for row in folders if row.state != "retired")
    assert ids(spark.read.parquet(live_path)) == list(range(51))
    assert {Path(row.path) for row in folders} == set(
        Path(warehouse.root).glob("*/data-*")
    )


def test_upsert_keys_can_differ_from_storage_keys(spark, warehouse):
    df = spark.range(20).withColumns({"text": F.hex("id"), "negative": -col("id")})
    warehouse.table("numbers").replace(df)
    for key in ("id", "text", "negative"):
        table = warehouse.keyed_table("numbers", [key])
        table.upsert(df.filter("id in (3, 4)"))
        assert ids(table.read()) == list(range(20))
        assert ids(table.read_groups(df.filter("id = 11"))) == [11]


def test_query_parameters_prevent_sql_injection(spark, warehouse):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    warehouse.table("people").replace(
        spark.createDataFrame([(1, "y"), (2, payload)], ["id", "name"])
    )
    assert ids(
        warehouse.sql("SELECT id FROM {people} WHERE name = :name", name=payload)
    ) == [2]


def test_crawl_log_round_trip(spark, awkward_dir, tmp_path):
    fetches_df = SITE_PAGES.read(spark, awkward_dir)
    folder = tmp_path / "pages"
    write_crawl_log(fetches_df, str(folder))
    assert_same_rows(read_crawl_log(spark, str(folder)), fetches_df)

    # Simulate a file truncated mid-line.
    (folder / "cut.json").write_text('{"fetch_id": 1, "url": "ht')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_crawl_log(spark, str(folder)).collect()


def test_database_round_trip(spark):
    database = Database.embedded(spark)
    df = spark.createDataFrame(
        [
            ("Miners' Club", ["Ωmega", None, 'a,"b"', "Ωmega"], 0.1 + 0.2),
            (None, [], None),
            ("", None, -9.0),
        ],
        "team string, opponents array<string>, rating double",
    )
    database.replace("schedules", spark.range(50))
    database.replace("schedules", df)
    for partition_spec in (None, JdbcPartitionSpec("rating", 0, 4)):
        assert_same_rows(
            database.read(spark, "schedules", ["opponents"], partition_spec),
            df,
            tolerance=0,
        )


def test_export_row_count_mismatch_raises_and_preserves_existing_table(
    spark, monkeypatch
):
    database = Database.embedded(spark)
    database.replace("numbers", spark.range(2))
    monkeypatch.setattr(Database, "count", lambda *_: 4)
    with pytest.raises(IncompleteExportError, match="4 rows instead of 3"):
        database.replace("numbers", spark.range(3))
    assert ids(database.read(spark, "numbers")) == [0, 1]


def test_database_repr_hides_credentials():
    # These are dummy credentials.
    assert "secret" not in repr(
        Database("jdbc:x://host?password=secret", {"password": "secret"})
    )


def test_staging_folder_is_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        (folder,) = {
            Path(file.removeprefix("file:")).parent for file in staged_df.inputFiles()
        }
        assert ids(staged_df) == [0, 1, 2] and folder.exists()
    assert not folder.exists()


def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        scratch.shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session({}))
    with pytest.raises(ValueError, match="embedded"):
        Database.embedded(make_fake_session({}))
