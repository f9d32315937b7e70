"""Scalability tests: task sizes and shuffle volumes must not grow faster than the input tables."""

import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, explode, floor, lag, lit, nullifzero, when

from tests.support.compare import assert_rows, assert_same_rows, connect_duckdb
from tests.support.tables import make_df, read_rows, write_table
from touchline.analysis import absences, backtests
from touchline.analysis import jobs as analysis
from touchline.form import jobs as form
from touchline.form import schedule
from touchline.form import steps as form_steps
from touchline.form.players import get_latest_entries
from touchline.form.season import Season
from touchline.functions.dates import Weeks
from touchline.models import adjusted, goals
from touchline.models import jobs as models
from touchline.operators import copies, joins, neighbours, shares
from touchline.operators.copies import distinct_by_group, top_n_distinct
from touchline.operators.ordered import GroupOrder, with_row_number
from touchline.plans import archive
from touchline.plans import jobs as plans
from touchline.reports import jobs as reports
from touchline.reports import steps as report_steps
from touchline.session import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from touchline.sources import tables
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse
from touchline.sql_definitions import build_query


class Write(NamedTuple):
    plan: str
    rows: int


@pytest.fixture
def writes(spark, monkeypatch) -> list[Write]:
    """Record the physical plan and row count of every Parquet write in the test."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)
        recorded_writes.append(
            Write(plan, spark.read.schema(writer._df.schema).parquet(path).count())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def short_tasks(spark, tiny_tasks) -> Iterator[None]:
    spark.conf.set(GROUP_ROWS_SETTING, 50)
    spark.conf.set(TASK_ROWS_SETTING, 100)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(scope="module")
def logs_dir(tmp_path_factory) -> str:
    """Write 2,400 match log entries for 200 shortlisted players and return the directory."""
    folder = tmp_path_factory.mktemp("logs")
    players = [{"player_id": f"{n}"} for n in range(200)]
    stats = {"league": "North", "xg": 2.0, "xa": 1.0, "goals": 1, "assists": 0}
    season = stats | {"player_name": "Ash", "team_title": "A", "games": 12}
    log = [
        stats
        | {"match_seq": n, "match_date": f"2024-12-{21 - n}", "minutes_played": 8 * n}
        for n in range(12)
    ]
    write_table(folder, tables.SEASON_PLAYERS, (player | season for player in players))
    write_table(
        folder,
        tables.PLAYER_MATCHES,
        (player | row for player in players for row in log),
    )
    for table in (tables.TEAM_PAST_MATCHES, tables.TEAM_MATCH_DATA):
        write_table(folder, table, [])
    return str(folder)


def reports_of_stored_form(spark, data_dir):
    warehouse = Warehouse(spark)
    plans.run_transformation(spark, data_dir, warehouse.root)
    warehouse.table("player").replace(tables.SEASON_PLAYERS.read(spark, data_dir))
    return plans.run_reports(spark, warehouse.root)


@pytest.mark.parametrize(
    "job",
    [
        models.playing_time_model,
        models.player_output_forecast,
        form.rolling_player_form,
        analysis.form_picks_backtest,
        form_steps.match_opponent,
        form.player_form,
        form_steps.recent_player_matches,
        report_steps.players_by_form,
        reports_of_stored_form,
        plans.run_transformation,
        reports.form_leaders,
        form_steps.player_totals,
    ],
)
def test_sort_task_count_scales_with_log_size(spark, logs_dir, short_tasks, job):
    sc = spark.sparkContext
    tag = f"tasks-of-{job.__name__}"
    sc.addJobTag(tag)
    try:
        assert job(spark, logs_dir).collect()
    finally:
        sc.removeJobTag(tag)
    tracker = sc.statusTracker()
    job_infos = map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    stages = (
        tracker.getStageInfo(stage)
        for info in job_infos
        if info
        for stage in info.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 20


def test_top_n_distinct_splits_hot_key_across_partitions(spark, short_tasks):
    df = spark.range(3000).select(
        lit("hot").alias("key"), (col("id") % 1500).alias("seq")
    )
    top_df = top_n_distinct(df, ["key", "seq"], ["key"], ["seq"], 3, "place")
    assert sorted(top_df.collect()) == [("hot", 0, 1), ("hot", 1, 2), ("hot", 2, 3)]
    plan = top_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*seq#", plan)


def test_goal_model_does_not_broadcast_teams(
    spark, awkward_dir, tiny_tasks, writes, monkeypatch
):
    monkeypatch.setattr(goals, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="largest leagues"):
        goals.fit_goal_factors(Season(spark, awkward_dir).played_matches())
    plan = "".join(write.plan for write in writes)
    assert set(re.findall(r"(\w+)Join \[league#\d+, (?:team|opponent)#", plan)) == {
        "SortMerge"
    }


def test_adjusted_ratings_do_not_broadcast_teams(
    spark, awkward_dir, tiny_tasks, writes
):
    adjusted.adjusted_ratings(Season(spark, awkward_dir).played_matches(), 2)
    plan = "".join(write.plan for write in writes)
    assert set(re.findall(r"(\w+)Join \[league#\d+, (?:team|opponent)#", plan)) == {
        "SortMerge"
    }


def test_fixture_backtest_reads_log_team_columns_once(spark, awkward_dir, writes):
    analysis.fixture_picks_backtest(spark, awkward_dir)
    assert sum("h_team#" in write.plan for write in writes) == 1


def test_points_varying_along_one_axis_probe_few_cells():
    rng = np.random.default_rng(0)
    points = rng.random((8192, 5)) * [1e-11, 1e-11, 1e-11, 1e-11, 1.0]
    probes, _ = neighbours._Cells.fit(points, 8).reached(
        points, np.full(len(points), 5e-4)
    )
    assert len(probes) < 1.5 * len(points)


def test_cell_returns_only_k_nearest_candidates_per_query(monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 300)
    vectors = np.random.default_rng(0).random((1000, 3)).tolist()
    ids = np.arange(1000)
    points = pa.table({"id": ids, "owner": ids, "vector": vectors, "at": vectors})
    queries = points.append_column("radius", pa.repeat(np.inf, 1000))
    assert set(
        np.bincount(neighbours._find_candidates(queries, points, 5)["id"], None, 1000)
    ) == {5}


def test_keyed_table_initial_load_shuffles_once(spark, warehouse, tiny_tasks, writes):
    table = warehouse.keyed_table("numbers", ["id"]).start_from(spark.range(40))
    assert (len(table.live_folders()), table.read().count()) == (10, 40)
    assert sum("Exchange" in write.plan for write in writes) == 1


def test_absence_impact_does_not_materialize_player_match_pairs(spark, writes):
    days = [datetime(2024, 8, 1) + timedelta(days=n) for n in range(50)]
    kickoffs = enumerate(days)
    dates = make_df(
        spark, tables.TEAM_MATCH_DATES, "match_seq kickoff_at", *kickoffs, team="A"
    )
    history = dates.withColumns({"xg": lit(1.0), "xga": lit(2.0)})
    players = [(n, f"{n}", days[0]) for n in range(40)]
    spells = make_df(
        spark, tables.PLAYER_SPELLS, "spell_id player_id joined_at", *players, team="A"
    )
    entries = [(f"{n}", f"{days[n]:%Y-%m-%d}") for n in range(40)]
    logs = make_df(spark, tables.PLAYER_MATCHES, "player_id match_date", *entries)
    assert_rows(
        absences.absence_impact(history, dates, spells, logs),
        "player_id matches_with matches_without missed_in_a_row",
        *((f"{n}", 1, 49, 49 - n) for n in range(40)),
    )
    assert max(write.rows for write in writes) <= 50


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 200)
    df = spark.range(10_000).select(col("id").cast("string"))
    retained_ids = [
        int(row.id) for row in joins.prefilter(df, df.filter("id < 1000")).collect()
    ]
    assert sorted(retained_ids)[:1000] == list(range(1000)) and len(retained_ids) < 2000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_fixed_partition_shuffles(plan: str) -> list[str]:
    """Return the keys of each shuffle whose partition count does not scale with the row count."""
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffle_keys]


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame with one group of 1,000 rows and 100 groups of ten rows each."""
    key = when(col("id") < 1000, 0).otherwise(floor(col("id") / 10))
    return materialize(
        spark.range(2000).select(key.alias("key"), col("id").alias("seq"))
    )


def test_deduplication_scales_partitions_on_skewed_data(lopsided, short_tasks):
    deduplicated = distinct_by_group(lopsided.union(lopsided), ["key"])
    assert find_fixed_partition_shuffles(get_executed_plan(deduplicated)) == []
    assert sorted(deduplicated.collect()) == sorted(lopsided.collect())


def test_slice_sort_scales_partitions(lopsided, short_tasks, writes):
    order = GroupOrder(lopsided, ["key"], ["seq"])
    numbered = order.numbered(lopsided, "place")
    lagged = order.with_neighbours(
        numbered, 1, lambda w: {"before": lag("place", 1, 0).over(w)}
    )
    ranks = [n + 1 if n < 1000 else n % 10 + 1 for n in range(2000)]
    actual = sorted(lagged.select("seq", "place", "before").collect())
    assert actual == [(n, rank, rank - 1) for n, rank in enumerate(ranks)]
    sort_inputs = re.findall(
        r"Sort \[key#\w+ [^,]*, _slice#[^,]*, seq#.*\n(.*)", writes[-1].plan
    )
    assert sum("REPARTITION_BY_NUM" in node for node in sort_inputs) >= 1
    assert find_fixed_partition_shuffles("\n".join(sort_inputs)) == []


def test_top_n_distinct_scales_partitions_on_skewed_data(lopsided, short_tasks):
    top_df = top_n_distinct(
        lopsided.union(lopsided), ["key", "seq"], ["key"], ["seq"], 3, "place"
    )
    assert find_fixed_partition_shuffles(get_executed_plan(top_df)) == []
    expected = [
        (key, 10 * key + n, n + 1) for key in (0, *range(100, 200)) for n in range(3)
    ]
    assert sorted(top_df.collect()) == expected


def test_player_form_scales_partitions_in_every_stage(
    spark, logs_dir, short_tasks, writes
):
    form_df = form.player_form(spark, logs_dir)
    assert find_fixed_partition_shuffles(writes[-1].plan) == []
    assert_rows(form_df, "player_id xtotal", *((f"{n}", 18.0) for n in range(200)))


def test_row_number_scales_partitions_for_small_groups(lopsided, short_tasks):
    numbered = with_row_number(lopsided.filter("key > 0"), ["key"], ["seq"])
    assert find_fixed_partition_shuffles(get_executed_plan(numbered)) == []
    assert sorted(numbered.collect()) == [
        (n // 10, n, n % 10 + 1) for n in range(1000, 2000)
    ]


@pytest.mark.parametrize("job", [reports.per_game_leaders, reports.attacking_leaders])
def test_season_leaders_scale_partitions(spark, logs_dir, short_tasks, job):
    leaders = job(spark, logs_dir, leaders=3)
    assert find_fixed_partition_shuffles(get_executed_plan(leaders)) == []
    assert_rows(leaders, "place player_id", (1, "0"), (2, "1"), (3, "10"))


def test_schedule_aggregation_scales_partitions(spark, short_tasks):
    fixture_rows = [
        (f"{n}", seq, f"{(n + seq + 1) % 100}") for n in range(100) for seq in range(8)
    ]
    columns = "team fixture_seq away_team"
    home_defaults = {"is_result": False, "side": "h"}
    fixtures = make_df(
        spark, tables.TEAM_MATCH_DATA, columns, *fixture_rows, **home_defaults
    )
    rating_rows = [("North", f"{n}", 2.0, 1.0) for n in range(100)]
    ratings = spark.createDataFrame(
        rating_rows, [*tables.TEAM, "defending_rating", "attacking_rating"]
    )
    totals = schedule.aggregate_schedule_totals(fixtures, ratings)
    assert "league, team" not in find_fixed_partition_shuffles(
        get_executed_plan(totals)
    )
    expected = ((f"{n}", 12.0) for n in range(100))
    assert_rows(totals, "team overall_opponent_defending_rating", *expected)


def test_form_leaders_scale_partitions(spark, logs_dir, short_tasks):
    leaders = reports.form_leaders(spark, logs_dir, leaders=3)
    assert find_fixed_partition_shuffles(get_executed_plan(leaders)) == []
    assert_rows(
        leaders,
        "place player_id xtotal",
        (1, "0", 18.0),
        (2, "1", 18.0),
        (3, "10", 18.0),
    )


def test_player_totals_scale_partitions_on_skewed_data(
    spark, logs_dir, tmp_path, short_tasks
):
    logs = read_rows(logs_dir, tables.PLAYER_MATCHES)
    older_entries = [logs[0] | {"match_seq": n, "xg": 9.0} for n in range(12, 1000)]
    write_table(tmp_path, tables.PLAYER_MATCHES, logs + older_entries)
    write_table(
        tmp_path, tables.SEASON_PLAYERS, read_rows(logs_dir, tables.SEASON_PLAYERS)
    )
    totals = form_steps.player_totals(spark, str(tmp_path))
    assert find_fixed_partition_shuffles(get_executed_plan(totals)) == []
    assert_rows(totals, "player_id xg", *((f"{n}", 12.0) for n in range(200)))


def test_totals_shuffle_only_latest_rows_of_gapless_logs(
    spark, logs_dir, short_tasks, monkeypatch
):
    shuffled_counts = []
    original_spread = copies.spread

    def record_spread(df: DataFrame, *args) -> DataFrame:
        if "match_date" in df.columns:
            shuffled_counts.append(df.count())
        return original_spread(df, *args)

    monkeypatch.setattr(copies, "spread", record_spread)
    totals = form_steps.player_totals(spark, logs_dir)
    assert shuffled_counts == [200 * 6]
    assert_rows(totals, "player_id xg", *((f"{n}", 12.0) for n in range(200)))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 2000, 0])
def test_latest_entries_handle_sequence_gaps(
    spark, short_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 20)
    cases = [
        ([0, 1, 2, 3, 4], [0, 1, 2]),
        ([0, 0, 2, 2, 7, 7, 9], [0, 2, 7]),
        ([50, 60, 70, 80], [50, 60, 70]),
        ([None, 1, 3, 4], [None, 1, 3]),
        ([-2, -1, 0, 1, 5], [-2, -1, 0]),
        ([1, 900], [1, 900]),
    ]
    logs = {f"{n}": cases[n % len(cases)] for n in range(180)} | {None: cases[1]}
    entries = [(player, seq) for player, (log, _) in logs.items() for seq in log]
    actual = get_latest_entries(
        make_df(spark, tables.PLAYER_MATCHES, "player_id match_seq", *entries), 3
    )
    expected = [
        (player, seq)
        for player, (_, latest_seqs) in logs.items()
        for seq in latest_seqs
    ]
    assert_rows(actual, "player_id match_seq", *expected)


@pytest.mark.parametrize("matches", [64, 70])
def test_latest_entries_are_complete_for_large_limits(spark, short_tasks, matches):
    spark.conf.set(GROUP_ROWS_SETTING, 500)
    logs = {
        f"{gap}": [seq for seq in range(80) if seq != gap] for gap in range(0, 80, 3)
    }
    entries = [(player, seq) for player, log in logs.items() for seq in log]
    logs_df = make_df(spark, tables.PLAYER_MATCHES, "player_id match_seq", *entries)
    expected = [(player, seq) for player, log in logs.items() for seq in log[:matches]]
    assert_rows(get_latest_entries(logs_df, matches), "player_id match_seq", *expected)


def test_form_backtest_writes_only_leaders_of_each_salt_bucket(
    spark, logs_dir, tiny_tasks, writes
):
    spark.conf.set(GROUP_ROWS_SETTING, 1000)
    leagues = explode(lit(list("ABCDEFGHIJ")))
    logs = Season(spark, logs_dir).logs().withColumn("league", leagues).toArrow()
    weeks = Weeks(date(2024, 12, 16), date(2024, 12, 23))
    assert_rows(
        backtests.backtest_form_leaders(spark.createDataFrame(logs), weeks),
        "week_start candidates picks pick_returns other_returns",
        *[(weeks.first, 200, 20, 20 * 6.0, 180 * 6.0), (weeks.last, 200, 20, 0.0, 0.0)]
        * 10,
    )
    plan, row_count = writes[-1]
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 2)
    assert "HashAggregate" not in plan and row_count == 10 * 2 * 20


def test_form_backtest_matches_sql_when_leagues_are_salted(
    spark, awkward_dir, short_tasks
):
    expected = connect_duckdb(awkward_dir).sql(build_query("form_picks_backtest"))
    assert_same_rows(analysis.form_picks_backtest(spark, awkward_dir), expected)


@pytest.mark.parametrize(("listed", "small_groups_are_cut"), [(2, False), (1, True)])
def test_with_salt_splits_large_groups(
    lopsided, short_tasks, monkeypatch, listed, small_groups_are_cut
):
    monkeypatch.setattr(shares, "MAX_LISTED_GROUPS", listed)
    df = lopsided.withColumn("key", nullifzero("key"))
    sizes = (
        shares.with_salt(df, ["key"], "seq", 2000)
        .groupBy("key", "share")
        .count()
        .collect()
    )
    assert (
        sum(size for *_, size in sizes) == 2000 and max(size for *_, size in sizes) < 50
    )
    assert (sum(key is not None for key, *_ in sizes) > 100) == small_groups_are_cut


@pytest.mark.parametrize("group_rows", [2, 12, 1000])
def test_form_backtest_handles_nulls_and_duplicates(spark, tiny_tasks, group_rows):
    spark.conf.set(GROUP_ROWS_SETTING, group_rows)
    days = [f"2024-12-{day:02d}" for day in (*range(2, 9), 8, *range(9, 16), 15)]
    players = [("North", "plain", 1.0), ("North", None, 0.5), (None, "stray", 9.0)]
    entries = [
        (*player, seq, day, 1.0)
        for player in players * 2
        for seq, day in enumerate(days)
    ]
    # Distinct entries share the same match_seq, and one of this player's four games has no date.
    same_seq_entries = [(None, 0.0), *((days[0], goals) for goals in (0.0, 1.0, 2.0))]
    same_seq_entries += [(days[-1], goals) for goals in (3.0, 4.0, None)]
    entries += [("North", "reused", 2.0, 0, *entry) for entry in same_seq_entries]
    columns = "league player_id xg match_seq match_date goals"
    logs = make_df(spark, tables.PLAYER_MATCHES, columns, *entries, xa=0.0, assists=0.0)
    weeks = Weeks(date(2024, 12, 9), date(2024, 12, 16))
    assert_rows(
        backtests.backtest_form_leaders(logs, weeks, leaders=1),
        "league week_start candidates picks pick_returns other_returns",
        ("North", weeks.first, 3, 1, 7.0, 8.0),
        ("North", weeks.last, 3, 1, 0.0, 0.0),
    )


def test_absence_aggregation_reuses_join_partitioning(
    spark, awkward_dir, short_tasks, writes
):
    spark.conf.set(GROUP_ROWS_SETTING, 100_000)
    impact = analysis.player_absence_impact(spark, awkward_dir)
    shuffles = find_fixed_partition_shuffles(
        writes[-1].plan + get_executed_plan(impact)
    )
    assert not [keys for keys in shuffles if "team" in keys]
    assert_same_rows(
        impact, connect_duckdb(awkward_dir).sql(build_query("player_absence_impact"))
    )


def test_absence_impact_uses_splittable_join_for_large_team(
    spark, awkward_dir, tiny_tasks, writes
):
    impact = analysis.player_absence_impact(spark, awkward_dir)
    assert re.search(r"Join \[league#\d+, team#\d+, _own_key#", writes[-1].plan)
    assert_same_rows(
        impact, connect_duckdb(awkward_dir).sql(build_query("player_absence_impact"))
    )


def test_only_overlapping_spells_are_split(spark, monkeypatch):
    joined_ids = []

    def record_lookup(df: DataFrame, *args) -> DataFrame:
        joined_ids.extend(row.player_id for row in df.collect())
        return joins.lookup(df, *args)

    monkeypatch.setattr(absences, "lookup", record_lookup)
    june, july, august = (datetime(2024, month, 1) for month in (6, 7, 8))
    transfer = [("moved", "A", june, july), ("moved", "B", july, None)]
    loan = [("lent", "A", june, None), ("lent", "B", july, august)]
    columns = "player_id team joined_at left_at"
    periods = absences.build_club_periods(
        make_df(spark, tables.PLAYER_SPELLS, columns, *transfer, *loan)
    )
    parent_club_periods = [("lent", "A", june, july), ("lent", "A", august, None)]
    assert_rows(periods, columns, *transfer, loan[1], *parent_club_periods)
    assert joined_ids == ["lent", "lent"]


@pytest.mark.parametrize("group_rows", [2, 1000])
def test_absence_impact_handles_nulls_duplicates_and_invalid_spells(
    spark, short_tasks, group_rows
):
    spark.conf.set(GROUP_ROWS_SETTING, group_rows)
    days = [datetime(2024, 8, day) for day in range(1, 6)]
    kickoffs = [*enumerate(days[:4]), (0, days[0]), (4, None), (None, days[4])]
    dates = make_df(
        spark, tables.TEAM_MATCH_DATES, "match_seq kickoff_at", *kickoffs, team="A"
    )
    xg_rows = [
        (0, 1.0),
        (0, 1.0),
        (1, None),
        (2, 3.0),
        (3, 4.0),
        (3, 8.0),
        (4, 9.0),
        (None, 9.0),
    ]
    history = make_df(
        spark, tables.TEAM_PAST_MATCHES, "match_seq xg", *xg_rows, team="A"
    )
    spell_rows = [
        (player, days[0], None) for player in ("abroad", "undated", "unlogged", None)
    ]
    spell_rows += [
        ("back", days[0], days[2]),
        ("back", days[3], None),
        ("back", None, None),
    ]
    spell_rows += [("never", days[1], days[1]), ("never", days[3], days[0])]
    spells = make_df(
        spark,
        tables.PLAYER_SPELLS,
        "player_id joined_at left_at",
        *spell_rows * 2,
        team="A",
    )
    entries = [
        (player, "North", "2024-08-01") for player in ("back", "never", "free", None)
    ]
    entries += [("abroad", None, "2024-08-01"), ("undated", "North", None)]
    logs = make_df(
        spark, tables.PLAYER_MATCHES, "player_id league match_date", *entries * 100
    )
    assert_rows(
        absences.absence_impact(history, dates, spells, logs),
        "player_id matches_with matches_without xg_with xg_without missed_in_a_row",
        ("back", 1, 3, 1.0, 6.0, 3),
        ("abroad", 0, 5, None, 4.0, 5),
        ("undated", 0, 5, None, 4.0, 5),
    )
