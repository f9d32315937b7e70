"""Planning reports based on unplayed fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from touchline.form.schedule import (
    kickoff_order,
    get_next_fixtures,
    get_unplayed_fixtures,
    with_opponent_ratings,
)
from touchline.functions.dates import (
    TimestampLike,
    as_date,
    as_timestamp_ntz,
    week_start,
)
from touchline.functions.football import by_side
from touchline.functions.text import kickoff_time
from touchline.operators.copies import distinct_by_group
from touchline.operators.joins import lookup, prefilter
from touchline.operators.ordered import distinct_in_order
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, PLAYER_MATCHES, SEASON_PLAYERS, TEAM


def fixture_ticker(
    fixtures: DataFrame, form: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Number each team's unplayed fixtures by kickoff and add opponent ratings and overdue flags."""
    unplayed, by_kickoff = distinct_in_order(
        get_unplayed_fixtures(fixtures), TEAM, kickoff_order()
    )
    return with_opponent_ratings(
        by_kickoff.numbered(unplayed, "fixture_no"), form
    ).select(
        *TEAM,
        "fixture_seq",
        "fixture_no",
        by_side(lit("Home"), lit("Away")).alias("venue"),
        "opponent",
        kickoff_time("kickoff").alias("kickoff_at"),
        (kickoff_time("kickoff") <= as_timestamp_ntz(as_of)).alias("overdue"),
        "opponent_known",
        "opponent_defending_rating",
        "opponent_attacking_rating",
    )


def blank_and_double_weeks(fixtures: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return upcoming league match weeks in which a team has no fixture or more than one."""
    weekly_counts = (
        get_unplayed_fixtures(fixtures)
        .filter(kickoff_time("kickoff") > as_timestamp_ntz(as_of))
        .distinct()
        .groupBy(*TEAM, week_start(kickoff_time("kickoff")).alias("week_start"))
        .agg(count("*").alias("fixtures"))
    )
    # collect_set is safe here: its size is bounded by the calendar, regardless of team count.
    weeks = weekly_counts.groupBy("league").agg(
        collect_set("week_start").alias("weeks")
    )
    calendar = lookup(fixtures.select(TEAM).distinct(), weeks, ["league"]).select(
        *TEAM, explode("weeks").alias("week_start")
    )
    return (
        calendar.join(weekly_counts, [*TEAM, "week_start"], "left")
        .fillna({"fixtures": 0})
        .filter(col("fixtures") != 1)
        .withColumn(
            "week_kind", when(col("fixtures") == 0, "blank").otherwise("double")
        )
    )


def record_against_next_opponent(
    players: DataFrame, fixtures: DataFrame, logs: DataFrame
) -> DataFrame:
    """Sum each player's metrics in past league matches between their team and its next opponent."""
    metrics = ("minutes_played", "xg", "xa", "goals", "assists")
    pairing_key = ["league", "first_side", "second_side"]

    next_fixtures = get_next_fixtures(fixtures, 1).select(*TEAM, "opponent")
    next_fixtures = materialize(_with_pairing(next_fixtures, "team", "opponent"))
    match_date = as_date("match_date").alias("day")
    entries = PLAYER_MATCHES.narrow(
        logs, "league", "h_team", "a_team", match_date, *metrics
    )
    appearances = _with_pairing(
        distinct_by_group(entries, ["player_id"]), "h_team", "a_team"
    )
    head_to_head = (
        prefilter(appearances, next_fixtures.select(pairing_key))
        .groupBy(*pairing_key, "player_id")
        .agg(
            count("*").alias("meetings"),
            *(F.sum(name).alias(name) for name in metrics),
            F.max("day").alias("last_meeting"),
        )
    )
    squads = SEASON_PLAYERS.distinct(players, col("team_title").alias("team"))
    return (
        lookup(squads, next_fixtures, TEAM)
        .join(head_to_head, [*pairing_key, "player_id"], "left")
        .select(*PLAYER, "team", "opponent", "meetings", *metrics, "last_meeting")
        .fillna(0, ["meetings", *metrics])
    )


def _with_pairing(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add the sorted team pair as a venue-independent join key, dropping rows with a null team."""
    return df.filter(
        col(left_col).isNotNull() & col(right_col).isNotNull()
    ).withColumns(
        {
            "first_side": least(left_col, right_col),
            "second_side": greatest(left_col, right_col),
        }
    )
