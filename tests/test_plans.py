"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col

from touchline.cli import JOBS
from touchline.form.season import Season
from touchline.ingest.frontier import with_fetch_state
from touchline.ingest.pages import get_latest_pages
from touchline.ingest.payloads import PLAYERS, validate_payloads, explode_valid_records
from touchline.plans.fixture_feed import version_history
from touchline.sources.tables import SITE_PAGES


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_team_form_prunes_rows_and_columns_before_single_shuffle(spark, sample_dir):
    plan = explain_plan(Season(spark, sample_dir).team_form())
    operators = parse_plan_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "npxg" not in plan and "updated_at" not in plan


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(
    spark, awkward_dir, tiny_tasks
):
    operators = parse_plan_operators(
        explain_plan(Season(spark, awkward_dir).team_form())
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["rolling_player_form", "finishing_by_season", "result_streaks"]
)
def test_deduplication_adds_no_extra_shuffle(spark, sample_dir, name):
    assert (
        parse_plan_operators(explain_plan(JOBS[name](spark, sample_dir))).count(
            "Exchange"
        )
        == 1
    )


def test_page_filters_are_pushed_down_and_payloads_decoded_once_in_jvm(
    spark, sample_dir
):
    validated_df = validate_payloads(
        get_latest_pages(SITE_PAGES.read(spark, sample_dir)), [PLAYERS]
    )
    plan = explain_plan(
        explode_valid_records(validated_df, PLAYERS).filter(col("games") > 3)
    )
    assert re.search(r"PushedFilters: .*http_status,200", plan)
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(url,https://stats.example/league/", plan
    )
    assert plan.count("regexp_extract_all") == 1 and plan.count('{"sealed":') == 1
    assert parse_plan_operators(plan).count("Exchange") == 1 and "Python" not in plan


def test_fetch_state_prunes_html_column(spark, sample_dir):
    fetches_df = SITE_PAGES.read(spark, sample_dir)
    assert "html" not in explain_plan(
        with_fetch_state(fetches_df.select("url"), fetches_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "blank_and_double_weeks",
        "match_odds",
        "prematch_form",
        "similar_players",
        "squad_picks",
        "unknown_team_names",
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(spark, sample_dir, name):
    forbidden_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
        "BatchEvalPython",
    }
    plan = explain_plan(JOBS[name](spark, sample_dir))
    assert (
        not forbidden_operators & set(parse_plan_operators(plan))
        and "SinglePartition" not in plan
    )


def test_chained_windows_on_hot_key_limit_scans_and_shuffles(
    spark, awkward_dir, tiny_tasks
):
    season = Season(spark, awkward_dir)
    operators = parse_plan_operators(
        explain_plan(version_history(season.fixtures(), season.fixture_updates()))
    )
    assert operators.count("Scan") <= 2 and operators.count("Exchange") <= 3


def test_player_form_filters_to_shortlist_before_sorting(spark, sample_dir):
    plan = explain_plan(Season(spark, sample_dir).player_form())
    assert plan.index("Join type: LeftSemi") < plan.index(") WindowGroupLimit")


def test_fixture_picks_spark_job_count_is_bounded(spark, larger_sample_dir):
    """Each shuffle and broadcast counts as a Spark job, and AQE may add or remove one."""
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sc = spark.sparkContext
    sc.setJobGroup("main report", "")
    try:
        JOBS["fixture_picks"](spark, larger_sample_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("main report")) <= 13
