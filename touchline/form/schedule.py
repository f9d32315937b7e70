"""Strength-of-schedule ratings for each team's next opponents.

The basic rating uses the next unplayed fixtures by kickoff, including overdue ones, and the
opponents' overall ratings. The venue rating uses the next future fixtures by ``fixture_seq``, and
rates each team by its home or away averages, depending on where it will play.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.functions.aggregates import collect_ordered_list, strict_sum
from touchline.functions.dates import TimestampLike, as_timestamp_ntz
from touchline.functions.football import fixture_opponent
from touchline.functions.text import kickoff_time
from touchline.operators.copies import (
    SizeEstimate,
    estimate_size,
    spread,
    top_n_distinct,
)
from touchline.operators.joins import lookup
from touchline.sources.screened import Screened
from touchline.sources.tables import TEAM, TEAM_MATCH_DATA

SCHEDULE_TABLE = "team_future_opponents_ratings"

FIXTURES_AHEAD = 6


def kickoff_order() -> list[Column]:
    """Return sort keys for kickoff order, nulls last. Kickoff strings sort chronologically."""
    return [col("kickoff").isNull(), col("kickoff"), col("fixture_seq")]


def get_unplayed_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return fixtures marked as unplayed, with an ``opponent`` column. Duplicates are kept."""
    unplayed = fixtures.filter(~col("is_result"))
    opponent = fixture_opponent().alias("opponent")
    return TEAM_MATCH_DATA.narrow(unplayed, "kickoff", "side", opponent)


def get_next_fixtures(
    fixtures: DataFrame,
    num_fixtures: int = FIXTURES_AHEAD,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Return each team's next unplayed fixtures by kickoff, deduplicated.

    ``size`` is an optional precomputed size estimate of the unplayed fixtures by team.
    """
    unplayed = get_unplayed_fixtures(fixtures)
    dedup_key = TEAM_MATCH_DATA.key
    return top_n_distinct(
        unplayed,
        dedup_key,
        TEAM,
        kickoff_order(),
        num_fixtures,
        "fixture_no",
        size=size,
    )


def with_opponent_ratings(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Left join the opponent's ratings to each fixture.

    A matched opponent can have null ratings, so ``opponent_known`` flags whether the join matched.
    """
    opponents = form.select(
        "league",
        col("team").alias("opponent"),
        lit(True).alias("opponent_known"),
        col("defending_rating").alias("opponent_defending_rating"),
        col("attacking_rating").alias("opponent_attacking_rating"),
    )
    rated_fixtures = lookup(fixtures, opponents, ["league", "opponent"], "left")
    return rated_fixtures.fillna({"opponent_known": False})


def aggregate_schedule_totals(
    fixtures: DataFrame, form: DataFrame, num_fixtures: int = FIXTURES_AHEAD
) -> DataFrame:
    """Collect each team's next opponents and sum their ratings, for ``split_valid_schedules``."""
    size = estimate_size(get_unplayed_fixtures(fixtures), TEAM)
    rated_fixtures = with_opponent_ratings(
        get_next_fixtures(fixtures, num_fixtures, size), form
    )
    return (
        spread(rated_fixtures, TEAM, size.rows)
        .groupBy(TEAM)
        .agg(
            collect_ordered_list("opponent", "fixture_no").alias("opponents"),
            strict_sum("opponent_defending_rating").alias(
                "overall_opponent_defending_rating"
            ),
            strict_sum("opponent_attacking_rating").alias(
                "overall_opponent_attacking_rating"
            ),
            _collect_unmatched_names("opponent").alias("unknown_names"),
        )
    )


def venue_and_opponent() -> list[Column]:
    """Derive venue and opponent from team names, whereas ``fixture_opponent`` uses ``side``."""
    is_home = col("home_team") == col("team")
    return [
        when(is_home, "Home").otherwise("Away").alias("venue"),
        when(is_home, col("away_team")).otherwise(col("home_team")).alias("opponent"),
    ]


def get_upcoming_fixtures(fixtures: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return fixtures after ``as_of`` that are not marked as played. Duplicates are kept."""
    is_unplayed = ~col("is_result").eqNullSafe(True)
    upcoming = fixtures.filter(
        is_unplayed & (kickoff_time("kickoff") > as_timestamp_ntz(as_of))
    )
    return TEAM_MATCH_DATA.narrow(upcoming, "kickoff", *venue_and_opponent())


def get_next_upcoming_fixtures(
    fixtures: DataFrame, as_of: TimestampLike, num_fixtures: int = FIXTURES_AHEAD
) -> DataFrame:
    upcoming = get_upcoming_fixtures(fixtures, as_of)
    return top_n_distinct(
        upcoming, TEAM_MATCH_DATA.key, TEAM, ["fixture_seq"], num_fixtures
    )


def with_venue_ratings(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Join both teams' home or away averages to each fixture, depending on where each plays."""
    is_home = col("venue") == "Home"
    rated_fixtures = fixtures
    for side, venues in (("opponent", ("away", "home")), ("team", ("home", "away"))):
        cols_by_metric = {
            metric: [f"avg_{venue}_{metric}" for venue in venues]
            for metric in ("def", "att")
        }
        avg_cols = [*cols_by_metric["def"], *cols_by_metric["att"]]
        known_flag = lit(True).alias(f"{side}_known")
        side_form = form.select(
            "league", col("team").alias(side), known_flag, *avg_cols
        )
        # Select the relevant averages now to keep the other venue's out of the next shuffle.
        ratings = {
            f"{side}_{metric}": when(is_home, col(col_if_home)).otherwise(
                col(col_if_away)
            )
            for metric, (col_if_home, col_if_away) in cols_by_metric.items()
        }
        rated_fixtures = (
            lookup(rated_fixtures, side_form, ["league", side], "left")
            .withColumns(ratings)
            .drop(*avg_cols)
        )

    return rated_fixtures.select(
        *fixtures.columns,
        isnotnull("team_known").alias("team_known"),
        isnotnull("opponent_known").alias("opponent_known"),
        col("opponent_def").alias("defence_of_team_against"),
        col("opponent_att").alias("attack_of_team_against"),
        col("team_def").alias("defending_rating"),
        col("team_att").alias("attacking_rating"),
    )


def aggregate_venue_totals(
    fixtures: DataFrame,
    form: DataFrame,
    as_of: TimestampLike,
    num_fixtures: int = FIXTURES_AHEAD,
) -> DataFrame:
    """Aggregate each team's next future fixtures and venue ratings, for ``split_valid_schedules``."""
    return (
        with_venue_ratings(
            get_next_upcoming_fixtures(fixtures, as_of, num_fixtures), form
        )
        .groupBy(TEAM)
        .agg(
            collect_ordered_list("opponent", "fixture_seq").alias("teams_against"),
            collect_ordered_list("venue", "fixture_seq").alias("home_or_away"),
            collect_ordered_list("kickoff", "fixture_seq").alias("kickoffs"),
            strict_sum("defence_of_team_against").alias("sum_of_defence_against"),
            strict_sum("attack_of_team_against").alias("sum_of_attack_against"),
            strict_sum("defending_rating").alias("defending_rating"),
            strict_sum("attacking_rating").alias("attacking_rating"),
            array_union(
                _collect_unmatched_names("team"), _collect_unmatched_names("opponent")
            ).alias("unknown_names"),
        )
    )


def split_valid_schedules(totals: DataFrame) -> Screened:
    """Reject schedules that reference a team with no form data, as their sums would mislead."""
    has_unknown_teams = F.size("unknown_names") > 0
    return Screened(
        totals.filter(~has_unknown_teams).drop("unknown_names"),
        totals.filter(has_unknown_teams).select(*TEAM, "unknown_names"),
    )


def _collect_unmatched_names(side: str) -> Column:
    """Collect the distinct unmatched names for ``side``. The struct wrapper preserves nulls."""
    unmatched_name = when(~col(f"{side}_known"), struct(col(side).alias("name")))
    return sort_array(collect_set(unmatched_name))["name"]
