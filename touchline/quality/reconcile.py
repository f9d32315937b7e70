"""Reconciliation checks between raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    trim,
    when,
)

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.columns import any_of
from touchline.functions.football import by_side
from touchline.functions.text import whole_number
from touchline.operators.copies import distinct_by_group
from touchline.operators.joins import lookup
from touchline.operators.spelling import best_fuzzy_matches
from touchline.sources.scratch import materialize
from touchline.sources.tables import (
    PLAYER,
    PLAYER_MATCHES,
    SEASON_PLAYERS,
    TEAM,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
)

# Maximum rounding error for expected goals, which are published to four decimal places.
XG_TOLERANCE = 0.00005


def unknown_team_names(fixtures: DataFrame, history: DataFrame) -> DataFrame:
    """Return fixture team names missing from ``history``, with the best fuzzy match, if any."""
    join_keys = ["league", "unknown_name"]
    known_teams = history.select("league", col("team").alias("suggestion")).distinct()
    team_names = array_distinct(array("home_team", "away_team"))
    unmatched = materialize(
        TEAM_MATCH_DATA.distinct(fixtures, "home_team", "away_team")
        .select("league", explode(team_names).alias("unknown_name"))
        .dropna()
        .groupBy(join_keys)
        .agg(count("*").alias("fixtures"))
        .join(known_teams.toDF(*join_keys), join_keys, "left_anti")
    )
    suggestions = best_fuzzy_matches(
        unmatched.withColumn("spelling", lower(trim("unknown_name"))),
        known_teams.withColumn("spelling", lower(trim("suggestion"))),
        ["league"],
        "suggestion",
    )
    return unmatched.join(
        suggestions.select(*join_keys, "suggestion", "distance"), join_keys, "left"
    )


def with_corrected_names(fixtures: DataFrame, history: DataFrame) -> DataFrame:
    """Replace misspelt home and away team names with their best fuzzy matches.

    A name with its own fixture list belongs to a team that has yet to play and is left unchanged.
    """
    join_keys = ["league", "unknown_name"]
    corrections = materialize(
        unknown_team_names(fixtures, history)
        .filter(isnotnull("suggestion"))
        .join(fixtures.select(TEAM).distinct().toDF(*join_keys), join_keys, "left_anti")
        .select(*join_keys, "suggestion")
    )
    corrected = fixtures
    for team_col in ("home_team", "away_team"):
        name_mapping = corrections.toDF("league", team_col, "meant")
        joined = lookup(corrected, name_mapping, ["league", team_col], "left")
        corrected = joined.withColumn(team_col, coalesce("meant", team_col)).select(
            fixtures.columns
        )
    return corrected


def compare_team_results(history: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compare each team's match and goal totals between its history and its fixture list."""

    def aggregate(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy(TEAM).agg(
            count_if("played").alias(f"{source}_matches"),
            *(
                F.sum(when(col("played"), col(metric))).alias(f"{source}_{metric}")
                for metric in ("scored", "missed")
            ),
        )

    history_results = TEAM_PAST_MATCHES.distinct(
        history, "scored", "missed", lit(True).alias("played")
    )
    fixture_results = TEAM_MATCH_DATA.distinct(
        fixtures,
        whole_number(by_side("goals_home", "goals_away")).alias("scored"),
        whole_number(by_side("goals_away", "goals_home")).alias("missed"),
        col("is_result").alias("played"),
    )
    joined = aggregate(history_results, "history").join(
        aggregate(fixture_results, "fixture"), TEAM, "full"
    )
    has_mismatch = any_of(
        col(f"history_{metric}") != col(f"fixture_{metric}")
        for metric in ("matches", "scored", "missed")
    )
    return joined.fillna(0).withColumn("agrees", ~has_mismatch)


def find_player_total_mismatches(
    players: DataFrame, season_logs: DataFrame
) -> DataFrame:
    """Return players whose season totals differ from their aggregated match logs."""
    log_totals = (
        distinct_by_group(
            PLAYER_MATCHES.narrow(season_logs, "league", "goals", "xg"), PLAYER
        )
        .groupBy(PLAYER)
        .agg(
            count("*").alias("log_games"),
            sum_or_zero("goals").alias("log_goals"),
            sum_or_zero("xg").alias("log_xg"),
        )
    )
    has_mismatch = (
        (col("games") != col("log_games"))
        | (col("goals") != col("log_goals"))
        | (F.abs(col("xg") - col("log_xg")) > XG_TOLERANCE)
    )
    mismatch_type = (
        when(col("games").isNull(), "no_totals")
        .when(col("log_games").isNull() & (col("games") > 0), "no_log")
        .when(has_mismatch, "differs")
    )
    joined = SEASON_PLAYERS.distinct(players, "games", "goals", "xg").join(
        log_totals, PLAYER, "full"
    )
    labelled = joined.select(
        *PLAYER, mismatch_type.alias("problem"), *joined.drop(*PLAYER).columns
    )
    return labelled.filter(col("problem").isNotNull())
