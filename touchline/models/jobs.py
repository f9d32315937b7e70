"""Jobs that each fit or apply one model to the raw tables in ``data_dir``.

Trained models are saved under ``output``, with their holdout loss in ``<job>_metrics``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.analysis.teams import league_table
from touchline.defaults import HOLDOUT_START
from touchline.form.season import Season
from touchline.models import (
    adjusted,
    elo,
    forecasts,
    goals,
    odds,
    outlook,
    results,
    squad,
    styles,
    weights,
)
from touchline.sources.tables import Source
from touchline.sources.warehouse import Warehouse


def match_odds(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return result and clean sheet probabilities for each unplayed match.

    No training is needed. Matches are excluded unless both teams have weighted form.
    """
    season = Season(spark, data_dir)
    return odds.match_odds(season.fixtures(), season.weighted_team_form())


def season_outlook(
    spark: SparkSession, data_dir: Source, *, playouts: int = outlook.NUM_SIMULATIONS
) -> DataFrame:
    """Return each team's expected final points and probabilities of finishing first and last.

    Remaining matches are sampled from ``match_odds``, and ties on points are broken by current
    position. Probabilities come from ``playouts`` Monte Carlo simulations, identical in every run.
    """
    standings = league_table(Season(spark, data_dir).history())
    return outlook.season_outlook(standings, match_odds(spark, data_dir), playouts)


def best_squad(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the valid fifteen-player squad with the highest output per game in each league.

    The solution is exact. Leagues whose players can't fill the quotas are excluded.
    """
    return squad.best_squads(Season(spark, data_dir).season_players())


def opponent_adjusted_ratings(
    spark: SparkSession,
    data_dir: Source,
    *,
    adjustments: int = adjusted.ADJUSTMENT_ITERATIONS,
) -> DataFrame:
    """Return season-long attack and defence ratings adjusted for opponent strength.

    The league average is 1, and a higher defence rating is worse. Unadjusted form can't distinguish
    a strong team from one that has had easy fixtures.
    """
    return adjusted.adjusted_ratings(
        Season(spark, data_dir).played_matches(), adjustments
    )


def elo_ratings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's current and peak Elo rating.

    Elo uses only results, so it serves as a cross-check on ratings based on expected goals.
    """
    return elo.elo_ratings(Season(spark, data_dir).played_matches())


def team_goal_model(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Fit a Poisson goal model per league and write its factors to ``team_goal_factors``.

    Multiplying the factors gives the predicted goals for any pairing, including unplayed ones.
    """
    factors = goals.fit_goal_factors(Season(spark, data_dir).played_matches())
    return Warehouse(spark, output).table("team_goal_factors").replace(factors)


def fit_rating_weights(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fit the weights of expected goals and assists to each league's actual returns.

    Errors are reported for both the fitted weights and the attacking rating's fixed weights, to
    show whether a change is worthwhile.
    """
    return weights.rating_weights(Season(spark, data_dir).logs())


def match_result_model(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a match result model and return the three outcome probabilities per holdout match.

    Teams with no prior matches are treated as average. The loss is reported alongside a baseline
    that always predicts the class priors.
    """
    played_matches = Season(spark, data_dir).played_matches()
    return results.forecast_results(
        played_matches, holdout_start, Warehouse(spark, output)
    )


def player_output_forecast(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a model of a player's next-match output and return a forecast per holdout appearance.

    ``baseline`` is the six-match average used in the reports, which the model should outperform.
    """
    logs = Season(spark, data_dir).logs()
    return forecasts.forecast_output(logs, holdout_start, Warehouse(spark, output))


def playing_time_model(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a playing time model and return each holdout appearance's probability of 60+ minutes.

    A player who is often substituted early earns fewer points, however good their rates are.
    """
    logs = Season(spark, data_dir).logs()
    return forecasts.forecast_playing_time(
        logs, holdout_start, Warehouse(spark, output)
    )


def similar_players(
    spark: SparkSession, data_dir: Source, *, count: int = styles.NUM_SIMILAR_PLAYERS
) -> DataFrame:
    """Return each regular player's nearest neighbours across all leagues, by five per-90 rates.

    Useful for finding replacements for injured or expensive players. The search is exact.
    """
    return styles.similar_players(Season(spark, data_dir).season_players(), count)


def player_style_clusters(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Cluster regular players into six playing styles with k-means.

    The scaling parameters and centroids are saved so that ``styles.assign_styles`` can assign new
    players without refitting.
    """
    return styles.cluster_styles(
        Season(spark, data_dir).season_players(), Warehouse(spark, output)
    )
