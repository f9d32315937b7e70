"""Match date inference for the team history table, which has no date column."""

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, first, isnull, lit

from touchline.form.matches import parse_scores
from touchline.functions.dates import as_date
from touchline.functions.football import by_side
from touchline.functions.text import kickoff_time
from touchline.operators.ordered import GroupOrder
from touchline.sources.scratch import materialize
from touchline.sources.tables import TEAM, TEAM_MATCH_DATA, TEAM_PAST_MATCHES

# Join keys, tried in order. Expected goals are more selective but are subject to revision.
_MATCHING_KEYS = (("h_a", "scored", "missed", "xg", "xga"), ("h_a", "scored", "missed"))


def infer_match_dates(
    history: DataFrame, fixtures: DataFrame, lookahead: int
) -> DataFrame:
    """Return each match with its inferred ``day``, if any, and the date it was ``known`` by.

    A team's matches and played fixtures with the same venue and score are paired in order, provided
    their counts are equal and every fixture has a kickoff. This keeps a missing or undated row from
    misaligning the others. For an undated match, ``known`` is backfilled from the first dated match
    among the next ``lookahead`` matches.
    """
    match_key = list(TEAM_PAST_MATCHES.key)
    matches = materialize(
        TEAM_PAST_MATCHES.distinct(history, *_MATCHING_KEYS[0], "xpts")
    )
    unmatched_history = matches
    unmatched_fixtures = materialize(_fixtures_as_history(fixtures))
    matched_dfs = []
    for matching_key in _MATCHING_KEYS:
        group_keys = [*TEAM, *matching_key]
        numbered_history = _with_group_counts(
            unmatched_history, group_keys, ["match_seq"], lit(0)
        )
        numbered_fixtures = _with_group_counts(
            unmatched_fixtures,
            group_keys,
            ["day", "fixture_seq"],
            isnull("day").cast("int"),
        )
        pairs = numbered_history.join(
            numbered_fixtures, [*group_keys, "nth", "alike", "undated"]
        )
        matched_dfs.append(materialize(pairs.select(*match_key, "fixture_seq", "day")))
        unmatched_history = unmatched_history.join(
            matched_dfs[-1], match_key, "left_anti"
        )
        unmatched_fixtures = unmatched_fixtures.join(
            matched_dfs[-1], list(TEAM_MATCH_DATA.key), "left_anti"
        )

    def backfill_known_date(window: WindowSpec) -> dict[str, Column]:
        return {
            "known": first("day", ignorenulls=True).over(
                window.rowsBetween(0, lookahead)
            )
        }

    with_dates = matches.join(
        reduce(DataFrame.union, matched_dfs).drop("fixture_seq"), match_key, "left"
    )
    return GroupOrder(matches, TEAM, ["match_seq"]).with_neighbours(
        with_dates, lookahead, backfill_known_date
    )


def _fixtures_as_history(fixtures: DataFrame) -> DataFrame:
    """Map played fixtures to the team history columns and add the kickoff date as ``day``."""
    return TEAM_MATCH_DATA.distinct(
        fixtures.filter("is_result").withColumns(parse_scores()),
        col("side").alias("h_a"),
        by_side("goals_home", "goals_away").alias("scored"),
        by_side("goals_away", "goals_home").alias("missed"),
        by_side("xgoals_home", "xgoals_away").alias("xg"),
        by_side("xgoals_away", "xgoals_home").alias("xga"),
        as_date(kickoff_time("kickoff")).alias("day"),
    )


def _with_group_counts(
    df: DataFrame, group_keys: list[str], sort_columns: list[str], undated_flag: Column
) -> DataFrame:
    return GroupOrder(df, group_keys, sort_columns).with_sums(
        df, {"nth": lit(1)}, {"alike": lit(1), "undated": undated_flag}
    )
