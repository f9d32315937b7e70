"""Historical team and player form computed over rolling windows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, count, datediff, lag, lead, struct

from touchline.form import players, teams
from touchline.form.matches import MATCH_KEY, appearances, join_home_and_away
from touchline.functions.aggregates import strict_sum
from touchline.functions.dates import as_date
from touchline.functions.football import expected_total
from touchline.operators.ordered import GroupOrder, distinct_in_order
from touchline.sources.tables import PLAYER_MATCHES, TEAM, TEAM_PAST_MATCHES


def with_team_history_windows(
    history: DataFrame,
    window_size: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Deduplicate each team's matches, split them by venue and add window columns, oldest first."""
    played = TEAM_PAST_MATCHES.narrow(history, "h_a", "xg", "xga")
    played, oldest_first = distinct_in_order(played, TEAM, ["match_seq"])
    return oldest_first.with_neighbours(
        teams.split_by_venue(played), window_size, build_columns
    )


def rolling_team_form(
    history: DataFrame, matches: int = teams.FORM_MATCHES
) -> DataFrame:
    """Compute each team's ratings after every match, over a trailing window that includes it."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - matches, 0)
        return {
            "span_matches": count("*").over(frame),
            **teams.compute_ratings(teams.rolling_venue_averages(frame)),
        }

    form = with_team_history_windows(history, matches, build_form_columns)
    return form.select(
        *TEAM, "match_seq", "span_matches", "attacking_rating", "defending_rating"
    )


def rolling_player_form(
    logs: DataFrame, matches: int = players.FORM_MATCHES
) -> DataFrame:
    """Compute each player's totals at every log entry, over a trailing window that includes it."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(0, matches - 1)
        return {
            "span_matches": count("*").over(frame),
            "total_minutes_played": strict_sum("minutes_played", frame),
            "xtotal": strict_sum("output", frame),
            "rest_days": datediff("match_date", lead("match_date").over(window)),
        }

    entries = PLAYER_MATCHES.narrow(
        logs,
        "league",
        as_date("match_date").alias("match_date"),
        "minutes_played",
        expected_total().alias("output"),
    )
    entries, newest_first = distinct_in_order(entries, ["player_id"], ["match_seq"])
    return newest_first.with_neighbours(entries, matches, build_form_columns).drop(
        "minutes_played", "output"
    )


def prematch_form(played: DataFrame, matches: int = teams.FORM_MATCHES) -> DataFrame:
    """Compute both teams' mean xG over their latest matches strictly before each kickoff."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-matches, -1)
        return {
            "first_at_kickoff": ~lag("kickoff_at")
            .over(window)
            .eqNullSafe(col("kickoff_at")),
            "matches": count("*").over(frame),
            "mean_for": avg("xg_for").over(frame),
            "mean_against": avg("xg_against").over(frame),
        }

    team_matches = appearances(played)
    # Keep the first row per team and kickoff: only its window frame excludes simultaneous matches.
    team_stats = (
        GroupOrder(
            team_matches, TEAM, ["kickoff_at", struct("fixture_seq", "home_team")]
        )
        .with_neighbours(team_matches, matches, build_form_columns)
        .filter("first_at_kickoff")
        .select(*TEAM, "kickoff_at", "matches", "mean_for", "mean_against")
        .withColumnsRenamed({"mean_for": "xg_for", "mean_against": "xg_against"})
    )
    return join_home_and_away(
        played.select(*MATCH_KEY, "away_team", "kickoff_at", "winner"), team_stats
    )
