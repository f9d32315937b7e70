"""Backtests of how well recent form predicts future performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from touchline.form import teams
from touchline.form.players import FORM_MATCHES, REGULAR_GAMES_THRESHOLD, date_order
from touchline.form.rolling import with_team_history_windows
from touchline.functions.dates import Weeks, as_date, week_start
from touchline.functions.football import expected_total
from touchline.functions.ordering import highest_first
from touchline.operators.copies import SizeEstimate, estimate_size, spread
from touchline.operators.ordered import distinct_in_order
from touchline.operators.shares import with_salt
from touchline.operators.top import top_n
from touchline.reports.leaders import FORM_LEADERS_LIMIT
from touchline.reports.picks import ACTIVITY_WINDOW_DAYS
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, PLAYER_MATCHES

CANDIDATE_SPANS = (4, 6, 8, 10)
CANDIDATE_WEIGHTS = (1.0, teams.VENUE_WEIGHT)

_BUCKET_KEY = ["league", "share"]
_LOG_KEY = [*_BUCKET_KEY, "player_id"]


def backtest_form_settings(
    history: DataFrame,
    spans: Sequence[int] = CANDIDATE_SPANS,
    weights: Sequence[float] = CANDIDATE_WEIGHTS,
) -> DataFrame:
    """Compute the mean absolute error of next-match forecasts per window size and venue weight."""

    def build_prior_form_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for span in spans:
            prior_window = window.rowsBetween(-span, -1)
            averages = (
                value.alias(name)
                for name, value in teams.rolling_venue_averages(prior_window).items()
            )
            columns[f"last_{span}"] = when(
                count("*").over(prior_window) == span, struct(*averages)
            )
        return columns

    def build_error_metrics(span: int, weight: float) -> Column:
        ratings = teams.compute_ratings(col(f"last_{span}"), weight)
        attack_error = F.abs(col("xg") - ratings["attacking_rating"] / (1 + weight))
        defence_error = F.abs(col("xga") - ratings["defending_rating"] / (1 + weight))
        is_valid = attack_error.isNotNull() & defence_error.isNotNull()
        return struct(
            lit(span).alias("span_matches"),
            lit(round(100 * weight)).alias("weight_pct"),
            count_if(is_valid).alias("cases"),
            avg(when(is_valid, attack_error)).alias("attack_error"),
            avg(when(is_valid, defence_error)).alias("defence_error"),
        )

    samples = with_team_history_windows(history, max(spans), build_prior_form_columns)
    error_metrics = array(
        *(build_error_metrics(span, weight) for span in spans for weight in weights)
    )
    return samples.agg(error_metrics.alias("settings")).select(inline("settings"))


def backtest_form_leaders(
    logs: DataFrame, weeks: Weeks, leaders: int = FORM_LEADERS_LIMIT
) -> DataFrame:
    """Compare goals plus assists of the form leaders and the other candidates, per league and week.

    Candidates are regular, recently active players, ranked each Monday on earlier matches only.
    Leagues are salted into buckets; each task processes whole buckets and emits only their totals
    and local leaders.
    """
    xtotal = expected_total()
    returns = col("goals") + col("assists")
    appearances = PLAYER_MATCHES.narrow(
        logs.filter(xtotal.isNotNull() & returns.isNotNull()),
        "league",
        as_date("match_date").alias("day"),
        xtotal.alias("output"),
        returns.alias("returns"),
    )
    size = estimate_size(appearances, PLAYER)
    day, tiebreaker = date_order()
    appearances = appearances.filter(isnotnull("league")).select(
        *PLAYER,
        tiebreaker.alias("turn"),
        week_start(day).alias("week"),
        day,
        "output",
        "returns",
    )
    appearances = with_salt(appearances, ["league"], "player_id", size.rows)
    if size.oversized:
        appearances = _compact_logs(appearances, size.rows)
    candidates = _score_weekly_candidates(appearances, weeks, size.rows).withColumns(
        {
            "standing": highest_first("form"),
            "candidates": lit(1),
            "all_returns": col("returns"),
        }
    )

    week_key = ["league", "week_start"]
    bucket_leaders = materialize(
        _select_leaders(candidates.drop("form"), [*_BUCKET_KEY, "week_start"], leaders)
    )
    picks = _select_leaders(
        spread(bucket_leaders, week_key, size.rows), week_key, leaders
    )
    weekly_totals = picks.groupBy(week_key).agg(
        F.sum("candidates").alias("candidates"),
        F.sum("all_returns").alias("all_returns"),
        count("*").alias("picks"),
        F.sum("returns").alias("pick_returns"),
    )
    other_returns = when(
        col("candidates") > col("picks"), col("all_returns") - col("pick_returns")
    )
    return weekly_totals.withColumn("other_returns", other_returns.otherwise(0.0)).drop(
        "all_returns"
    )


def _compact_logs(appearances: DataFrame, row_count: int) -> DataFrame:
    """Reduce each player's weekly logs to the latest rows needed to compute form.

    Large weeks are salted and compacted per bucket, with each bucket's total returns stored on its
    last row. ``nth`` prevents rows that differed only in returns from being deduplicated later.
    """
    week_key = [*_LOG_KEY, "week"]
    salted_key = [*_LOG_KEY, "week", "part"]
    salted = with_salt(appearances, week_key, "turn", row_count, "part")
    salted, by_date = distinct_in_order(
        salted, salted_key, ["day", "turn"], dealt_by=salted_key
    )
    totals = {"last": lit(1), "part_returns": col("returns")}
    rows_following = col("last") - col("nth")
    return (
        by_date.with_sums(salted, {"nth": lit(1)}, totals)
        .filter((rows_following < FORM_MATCHES) | isnull("week"))
        .withColumn("returns", when(rows_following == 0, col("part_returns")))
        .select(*appearances.columns, "nth")
    )


def _score_weekly_candidates(
    appearances: DataFrame, weeks: Weeks, row_count: int
) -> DataFrame:
    """Return each Monday's candidates with their prior ``form`` and that week's ``returns``."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        form_window = window.rowsBetween(1 - FORM_MATCHES, 0)
        return {
            "games": count("*").over(form_window),
            "form": F.sum("output").over(form_window),
            "next_week": lead("week").over(window),
            "next_returns": lead("returns").over(window),
        }

    # Order by week first so the weekly sums and the rolling form share one sort.
    sort_columns = ["week", "day", "turn"]
    size = SizeEstimate(row_count, oversized=False)
    appearances, by_date = distinct_in_order(
        appearances, _LOG_KEY, sort_columns, size, dealt_by=_BUCKET_KEY
    )
    with_weekly_returns = appearances.withColumn(
        "returns", F.sum("returns").over(Window.partitionBy(*_LOG_KEY, "week"))
    )
    # An appearance applies to each Monday on which it is the player's latest and is still within
    # the activity window.
    week_starts = weeks.each(
        after="day",
        through=least("next_week", date_add("day", ACTIVITY_WINDOW_DAYS - 1)),
    )
    plays_in_week = (col("next_week") == col("week_start")) & isnotnull("player_id")
    return (
        by_date.with_neighbours(with_weekly_returns, FORM_MATCHES, build_form_columns)
        .filter(col("games") > REGULAR_GAMES_THRESHOLD)
        .withColumn("week_start", week_starts)
        .select(
            *_LOG_KEY,
            "week_start",
            "form",
            when(plays_in_week, col("next_returns")).alias("returns"),
        )
        .fillna(0, ["form", "returns"])
    )


def _select_leaders(
    candidates: DataFrame, keys: Sequence[str], leaders: int
) -> DataFrame:
    """Select the top ``leaders`` rows per group.

    The group totals ``candidates`` and ``all_returns`` are set only on the top-ranked row, to avoid
    double counting.
    """
    sort_columns = ["standing", "player_id"]
    total_columns = ["candidates", "all_returns"]
    rank_window = Window.partitionBy(*keys).orderBy(*sort_columns)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = candidates.withColumns(
        {name: F.sum(name).over(group_window) for name in total_columns}
    )
    first_row_totals = {
        name: when(col("place") == 1, col(name)) for name in total_columns
    }
    return (
        top_n(with_totals, keys, sort_columns, leaders, "place")
        .withColumns(first_row_totals)
        .drop("place")
    )
