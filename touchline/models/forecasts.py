"""Forecasts of a player's next-match output and playing time, using features from earlier days."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, greatest, lag, lead, lit, log

from touchline.form.players import FORM_MATCHES, date_order
from touchline.functions.dates import as_date
from touchline.functions.football import expected_total
from touchline.models.training import fit_and_save, report_loss, with_features
from touchline.operators.joins import lookup
from touchline.operators.ordered import distinct_in_order
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER_MATCHES
from touchline.sources.warehouse import Warehouse

OUTPUT_FEATURES = ("baseline", "career_output", "recent_minutes")
PLAYING_TIME_FEATURES = ("career_log_odds", "recent_share", "last_minutes")

FULL_APPEARANCE_MINUTES = 60
PLAYING_TIME_HISTORY = 3


def output_examples(logs: DataFrame) -> DataFrame:
    """Return appearances with at least six prior ones, labelled with expected goals plus assists."""

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        form_window = window.rowsBetween(-FORM_MATCHES, -1)
        return {
            "baseline": avg("label").over(form_window),
            "recent_minutes": coalesce(
                avg("minutes_played").over(form_window), lit(0.0)
            ),
        }

    entries = _build_labelled_entries(logs, expected_total())
    examples = _with_history_features(
        entries, FORM_MATCHES, build_rolling_features, ["baseline", "recent_minutes"]
    )
    return examples.withColumn("career_output", col("past_total") / col("past_matches"))


def playing_time_examples(logs: DataFrame) -> DataFrame:
    """Return appearances with at least three prior ones, labelled 1 for 60 or more minutes."""

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent_share": avg("label").over(window.rowsBetween(-FORM_MATCHES, -1)),
            "last_minutes": lag("minutes_played").over(window),
        }

    entries = _build_labelled_entries(
        logs, (col("minutes_played") >= FULL_APPEARANCE_MINUTES).cast("double")
    )
    examples = _with_history_features(
        entries,
        PLAYING_TIME_HISTORY,
        build_rolling_features,
        ["recent_share", "last_minutes"],
    )
    full_count = col("past_total")
    short_count = col("past_matches") - col("past_total")
    return examples.withColumn(
        "career_log_odds", log((full_count + 1) / (short_count + 1))
    )


def forecast_output(
    logs: DataFrame, holdout_start: date, warehouse: Warehouse
) -> DataFrame:
    """Fit a linear regression on appearances before ``holdout_start`` and score the rest."""
    model_name = "player_output_forecast"
    train_df, holdout_df = _split_train_holdout(output_examples(logs), holdout_start)
    estimator = LinearRegression(solver="normal")
    model, model_path = fit_and_save(
        estimator, train_df, OUTPUT_FEATURES, 1, warehouse, model_name
    )
    scored_df = model.transform(with_features(holdout_df, OUTPUT_FEATURES)).select(
        *PLAYER_MATCHES.key,
        col("label").alias("actual"),
        "baseline",
        greatest("prediction", lit(0.0)).alias("predicted"),
    )
    losses = (
        (col(forecast) - col("actual")) ** 2 for forecast in ("predicted", "baseline")
    )
    report_loss(scored_df, *losses, warehouse, model_name, model_path)
    return scored_df


def forecast_playing_time(
    logs: DataFrame, holdout_start: date, warehouse: Warehouse
) -> DataFrame:
    """Fit a logistic regression on appearances before ``holdout_start`` and score the rest."""
    model_name = "playing_time_model"
    train_df, holdout_df = _split_train_holdout(
        playing_time_examples(logs), holdout_start
    )
    estimator = LogisticRegression(regParam=0.0001, tol=1e-5)
    model, model_path = fit_and_save(
        estimator, train_df, PLAYING_TIME_FEATURES, 2, warehouse, model_name
    )
    scored_df = model.transform(with_features(holdout_df, PLAYING_TIME_FEATURES))
    scored_df = scored_df.withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )

    base_rate = lit(train_df.agg(avg("label")).first()[0])
    losses = (
        (forecast - col("label")) ** 2 for forecast in (col("probability"), base_rate)
    )
    report_loss(scored_df, *losses, warehouse, model_name, model_path)
    return scored_df.select(
        *PLAYER_MATCHES.key, (col("label") == 1).alias("played_60"), "probability"
    )


def _build_labelled_entries(logs: DataFrame, label: Column) -> DataFrame:
    return PLAYER_MATCHES.narrow(
        logs.filter(label.isNotNull()),
        as_date("match_date").alias("day"),
        "minutes_played",
        label.alias("label"),
    )


def _with_history_features(
    entries: DataFrame,
    min_matches: int,
    build_rolling_features: Callable[[WindowSpec], dict[str, Column]],
    rolling_cols: Sequence[str],
) -> DataFrame:
    """Add features computed from the player's entries on strictly earlier days.

    Adds the prior match count, the prior label sum, and rolling features, which may look back up
    to six entries. Entries with fewer than ``min_matches`` prior matches are dropped.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **build_rolling_features(window),
            "same_day_before": lag("day").over(window).eqNullSafe(col("day")),
            "same_day_after": lead("day").over(window).eqNullSafe(col("day")),
        }

    base_cols = [*PLAYER_MATCHES.key, "day", "label"]
    history_cols = ["past_matches", "past_total", *rolling_cols]
    entries, ordering = distinct_in_order(entries, ["player_id"], date_order())
    running_totals = ordering.with_sums(
        entries, {"matches": lit(1), "total": col("label")}
    )
    features = materialize(
        ordering.with_neighbours(running_totals, FORM_MATCHES, build_window_columns)
        .withColumn("past_matches", col("matches") - 1)
        .withColumn("past_total", col("total") - col("label"))
        .filter(col("past_matches") >= min_matches)
        .select(*base_cols, *history_cols, "same_day_before", "same_day_after")
    )
    # Only a day's first entry is free of same-day leakage; the few later ones reuse its features.
    first_entries = features.filter(~col("same_day_before"))
    shared_features = first_entries.filter("same_day_after").select(
        "player_id", "day", *history_cols
    )
    later_entries = lookup(
        features.filter("same_day_before").select(base_cols),
        shared_features,
        ["player_id", "day"],
    )
    return first_entries.select(*base_cols, *history_cols).unionByName(later_entries)


def _split_train_holdout(
    examples: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    is_holdout = col("day") >= holdout_start
    return examples.filter(~is_holdout), examples.filter(is_holdout)
