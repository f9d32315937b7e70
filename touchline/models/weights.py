"""Per-league regression weights for expected goals and expected assists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from touchline.functions.football import GOAL_WEIGHT, expected_total
from touchline.sources.tables import PLAYER_MATCHES

ASSIST_WEIGHT = 1.0


def rating_weights(match_logs: DataFrame) -> DataFrame:
    """Fit a ridge regression of goals plus assists on xg and xa, shrunk towards the fixed weights.

    Six sums per league determine both the solution and its errors, so the logs are read once.
    """
    target = col("goals") + col("assists")
    valid_logs = match_logs.filter(expected_total().isNotNull() & target.isNotNull())
    examples = PLAYER_MATCHES.distinct(
        valid_logs, "league", "xg", "xa", target.alias("returns")
    )

    g = col("xg")
    a = col("xa")
    y = col("returns")
    gg, ga, aa, gy, ay, yy = (
        F.sum(term) for term in (g * g, g * a, a * a, g * y, a * y, y * y)
    )
    determinant = (gg + 1) * (aa + 1) - ga * ga
    xg_weight = (
        (aa + 1) * (gy + GOAL_WEIGHT) - ga * (ay + ASSIST_WEIGHT)
    ) / determinant
    xa_weight = (
        (gg + 1) * (ay + ASSIST_WEIGHT) - ga * (gy + GOAL_WEIGHT)
    ) / determinant

    def mean_squared_error(w_xg: Column | float, w_xa: Column | float) -> Column:
        quadratic_term = w_xg * w_xg * gg + 2 * w_xg * w_xa * ga + w_xa * w_xa * aa
        sum_squared_errors = yy - 2 * (w_xg * gy + w_xa * ay) + quadratic_term
        return greatest(sum_squared_errors, lit(0.0)) / count("*")

    fixed_error = mean_squared_error(GOAL_WEIGHT, ASSIST_WEIGHT)
    return examples.groupBy("league").agg(
        count("*").alias("examples"),
        xg_weight.alias("xg_weight"),
        xa_weight.alias("xa_weight"),
        least(mean_squared_error(xg_weight, xa_weight), fixed_error).alias(
            "fitted_error"
        ),
        fixed_error.alias("fixed_error"),
    )
