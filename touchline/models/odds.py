"""Match odds from home and away form, modelling each side's goals as independent Poisson counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, exp, lit, sequence, struct

from touchline.form.matches import MATCH_KEY
from touchline.operators.joins import lookup
from touchline.sources.tables import TEAM, TEAM_MATCH_DATA

MAX_GOALS = 15

OUTCOMES = ("p_home", "p_draw", "p_away")


def match_odds(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Return outcome and clean-sheet probabilities for unplayed fixtures between rated teams."""
    unplayed_at_home = fixtures.filter(~col("is_result") & (col("side") == "h"))
    matches = TEAM_MATCH_DATA.distinct(unplayed_at_home, "away_team").toDF(
        *MATCH_KEY, "away_team"
    )
    for side in ("home", "away"):
        averages = form.select(*TEAM, f"avg_{side}_att", f"avg_{side}_def")
        side_averages = averages.withColumnRenamed("team", f"{side}_team")
        matches = lookup(matches, side_averages, ["league", f"{side}_team"])

    home_rate = col("home_rate")
    away_rate = col("away_rate")
    goal_rates = matches.select(
        *MATCH_KEY,
        "away_team",
        ((col("avg_home_att") + col("avg_away_def")) / 2).alias("home_rate"),
        ((col("avg_away_att") + col("avg_home_def")) / 2).alias("away_rate"),
    ).filter((home_rate > 0) & (away_rate > 0))
    return goal_rates.withColumn(
        "chances", _outcome_probabilities(home_rate, away_rate)
    ).select(
        *goal_rates.columns,
        *(f"chances.{outcome}" for outcome in OUTCOMES),
        exp(-away_rate).alias("home_clean_sheet"),
        exp(-home_rate).alias("away_clean_sheet"),
    )


def _outcome_probabilities(home_rate: Column, away_rate: Column) -> Column:
    """Sum outcome probabilities in one pass over goal counts, tracking each side's PMF and CDF."""

    def make_state(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, goals: Column) -> Column:
        return make_state(
            home=acc["home"] * home_rate / (goals + 1),
            away=acc["away"] * away_rate / (goals + 1),
            home_fewer=acc["home_fewer"] + acc["home"],
            away_fewer=acc["away_fewer"] + acc["away"],
            p_home=acc["p_home"] + acc["home"] * acc["away_fewer"],
            p_draw=acc["p_draw"] + acc["home"] * acc["away"],
            p_away=acc["p_away"] + acc["away"] * acc["home_fewer"],
        )

    zeros = dict.fromkeys(("home_fewer", "away_fewer", *OUTCOMES), lit(0.0))
    initial_state = make_state(home=exp(-home_rate), away=exp(-away_rate), **zeros)
    return aggregate(sequence(lit(0), lit(MAX_GOALS)), initial_state, update_state)
