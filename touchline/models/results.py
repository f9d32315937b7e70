"""Home win, draw and away win probabilities, learnt from the teams' earlier matches."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, lit, log, transform

from touchline.form.matches import MATCH_KEY, appearances, join_home_and_away
from touchline.functions.dates import as_timestamp_ntz
from touchline.models.odds import OUTCOMES
from touchline.models.training import fit_and_save, report_loss, with_features
from touchline.operators.ordered import GroupOrder
from touchline.sources.scratch import materialize
from touchline.sources.tables import TEAM
from touchline.sources.warehouse import Warehouse

NAME = "match_result_model"
WINNERS = ["h", "d", "a"]
FEATURES = ("xg_edge", "goal_edge")

# Smooth each team's means with this many zero-margin matches to avoid overweighting early results.
PRIOR_MATCHES = 3

# Probability floor, so that no outcome is predicted to be impossible.
MIN_PROBABILITY = 1e-6


def match_features(played: DataFrame) -> DataFrame:
    """Return each match's label and home-minus-away differences in mean pre-kickoff margins."""
    margins = {
        "matches": lit(1),
        "xg": col("xg_for") - col("xg_against"),
        "goal": (col("goals_for") - col("goals_against")).cast("double"),
    }
    per_kickoff = (
        appearances(played)
        .groupBy(*TEAM, "kickoff_at")
        .agg(*(F.sum(value).alias(name) for name, value in margins.items()))
    )
    running_totals = GroupOrder(per_kickoff, TEAM, ["kickoff_at"]).with_sums(
        per_kickoff, {f"all_{name}": col(name) for name in margins}
    )
    previous_totals = {name: col(f"all_{name}") - col(name) for name in margins}
    mean_margins = running_totals.select(
        *TEAM,
        "kickoff_at",
        *(
            (
                previous_totals[name] / (previous_totals["matches"] + PRIOR_MATCHES)
            ).alias(name)
            for name in ("xg", "goal")
        ),
    )
    matches = played.select(*MATCH_KEY, "away_team", "kickoff_at", "winner")
    return join_home_and_away(matches, mean_margins).select(
        *matches.columns,
        (col("home_xg") - col("away_xg")).alias("xg_edge"),
        (col("home_goal") - col("away_goal")).alias("goal_edge"),
        (array_position(lit(WINNERS), col("winner")) - 1).cast("int").alias("label"),
    )


def forecast_results(
    played: DataFrame, holdout_start: date, warehouse: Warehouse
) -> DataFrame:
    """Fit a multinomial regression on matches before ``holdout_start`` and score the holdout."""
    examples = materialize(match_features(materialize(played)))
    is_holdout = col("kickoff_at") >= as_timestamp_ntz(holdout_start)
    training = examples.filter(~is_holdout)
    estimator = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-5)
    model, path = fit_and_save(
        estimator, training, FEATURES, len(WINNERS), warehouse, NAME
    )

    probabilities = transform(
        vector_to_array(col("probability")),
        lambda p: MIN_PROBABILITY + (1 - len(WINNERS) * MIN_PROBABILITY) * p,
    )
    scored = model.transform(with_features(examples.filter(is_holdout), FEATURES))
    scored = scored.withColumn("chances", probabilities)

    class_priors = training.agg(
        *(avg((col("winner") == w).cast("double")) for w in WINNERS)
    ).first()
    baseline = lit(list(class_priors)).cast("array<double>")
    losses = (-log(forecast[col("label")]) for forecast in (col("chances"), baseline))
    report_loss(scored, *losses, warehouse, NAME, path)
    outcomes = (
        col("chances")[index].alias(name) for index, name in enumerate(OUTCOMES)
    )
    return scored.select(*MATCH_KEY, "away_team", "winner", *outcomes)
