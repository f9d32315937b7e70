"""Backtest the pick reports as of each past Monday and measure how their picks performed.

All weeks are replayed in a single query plan. Each row is exploded to the Mondays it applies to,
and the week is encoded in ``league`` as a composite key, so that the regular form and report
functions process each (league, week) pair independently.

Results and stats are point-in-time correct, with two exceptions for which these tables keep no
history: the team in a player's season totals, and a fixture's final kickoff time.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from touchline.analysis.dating import infer_match_dates
from touchline.form import players, schedule, teams
from touchline.form.season import Season
from touchline.functions.aggregates import strict_sum, sum_or_zero
from touchline.functions.dates import Weeks, as_date, days_since, week_start
from touchline.functions.football import expected_total
from touchline.functions.ordering import comparable
from touchline.functions.text import kickoff_time
from touchline.operators.copies import distinct_by_group
from touchline.operators.joins import lookup, prefilter
from touchline.operators.ordered import GroupOrder, distinct_in_order
from touchline.reports import picks
from touchline.reports.teams import (
    BEST_SQUAD_TEAMS_LIMIT,
    get_easiest_schedules,
    get_teams_facing_weakest_defences,
)
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.screened import Screened
from touchline.sources.tables import (
    PLAYER,
    PLAYER_MATCHES,
    SEASON_PLAYERS,
    TEAM,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
    TEAM_ROSTERS,
)

OUTCOME_METRICS = ("minutes_played", "goals", "assists", "xtotal")

_METRICS = ("minutes_played", "goals", "assists", "xg", "xa")
_PLAYER_WEEK_KEY = [*PLAYER, "week_start"]


def replay_pick_reports(season: Season, season_start: date) -> Screened:
    """Return pick counts and totals per league, week and report, with undated matches as rejects."""
    weeks = Weeks.completed(season_start, season.as_of.date())
    window_size = teams.WEIGHTED_FORM_MATCHES
    history = materialize(
        infer_match_dates(season.history(), season.fixtures(), window_size)
    )
    logs = season.logs_since(season_start)

    def build_player_tables() -> tuple[DataFrame, DataFrame]:
        entries = distinct_by_group(_select_log_entries(logs, "league"), PLAYER)
        weekly = materialize(
            _with_shortlist_status(_weekly_totals(entries, PLAYER), PLAYER)
        )
        return weekly, materialize(_active_by_week(weekly, logs, season, weeks))

    (weekly, active), (base_schedules, venue_schedules) = run_concurrently(
        season.spark,
        build_player_tables,
        lambda: _schedules_by_week(history, season.fixtures(), weeks),
    )

    has_name = isnotnull("player_name")
    team = col("team_title").alias("team")
    season_teams = SEASON_PLAYERS.distinct(
        season.season_players().filter(has_name), team
    )
    shortlisted = _forward_fill_weeks(
        weekly.filter("on_season_shortlist"), PLAYER, weeks
    )
    fixture_candidates = _with_week_league_key(
        lookup(shortlisted, season_teams, PLAYER)
    )

    reports = {
        "fixture_picks": (fixture_candidates, get_easiest_schedules(base_schedules)),
        "squad_picks": (
            picks.select_players_per_team(active),
            get_teams_facing_weakest_defences(venue_schedules),
        ),
        "squad_picks_best": (
            picks.select_players_per_team(active, pick="highest"),
            get_teams_facing_weakest_defences(venue_schedules, BEST_SQUAD_TEAMS_LIMIT),
        ),
    }
    report_picks = (
        lookup(candidates, selected_teams.select(TEAM), TEAM).select(
            _league_from_key().alias("league"),
            "player_id",
            "week_start",
            lit(name).alias("report"),
        )
        for name, (candidates, selected_teams) in reports.items()
    )
    undated = TEAM_PAST_MATCHES.narrow(history.filter(isnull("day")), "known")
    return Screened(
        _aggregate_pick_outcomes(
            materialize(reduce(DataFrame.union, report_picks)), weekly
        ),
        undated,
    )


def _aggregate_pick_outcomes(report_picks: DataFrame, weekly: DataFrame) -> DataFrame:
    returns = sum_or_zero("goals") + sum_or_zero("assists")
    outcomes = prefilter(weekly, report_picks.select(PLAYER).distinct())
    return (
        report_picks.repartition(*_PLAYER_WEEK_KEY)
        .distinct()
        .join(outcomes, _PLAYER_WEEK_KEY, "left")
        .groupBy("league", "week_start", "report")
        .agg(
            count("*").alias("picks"),
            count("games").alias("picks_who_played"),
            *(sum_or_zero(name).alias(name) for name in OUTCOME_METRICS),
            (returns / count("*")).alias("returns_per_pick"),
        )
    )


def _select_log_entries(logs: DataFrame, *columns: str) -> DataFrame:
    return PLAYER_MATCHES.narrow(
        logs, as_date("match_date").alias("day"), *_METRICS, *columns
    )


def _weekly_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    return (
        entries.groupBy(*keys, week_start("day").alias("week_start"))
        .agg(
            count("*").alias("games"),
            *(sum_or_zero(name).alias(name) for name in _METRICS),
        )
        .withColumn("xtotal", expected_total())
    )


def _with_shortlist_status(weekly: DataFrame, keys: list[str]) -> DataFrame:
    """Return weekly outcomes with shortlist flags based on cumulative totals through each week."""
    # There is one row per key and week, so partition size is bounded by the number of weeks.
    cumulative_window = Window.partitionBy(keys).orderBy("week_start")
    totals = weekly.select(
        struct(*keys, "week_start", "games", *OUTCOME_METRICS).alias("week"),
        lead("week_start").over(cumulative_window).alias("next_week"),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("games", "xg", "xa")
        ),
    ).withColumn("xtotal", comparable(expected_total()))
    return totals.select(
        "week.*",
        "next_week",
        players.on_season_shortlist().alias("on_season_shortlist"),
        players.on_roster_shortlist().alias("on_roster_shortlist"),
    )


def _forward_fill_weeks(
    snapshots: DataFrame, keys: list[str], weeks: Weeks
) -> DataFrame:
    """Forward-fill each snapshot's keys to every Monday on which it was the latest snapshot."""
    mondays = weeks.each(after="week_start", through="next_week")
    return snapshots.select(*keys, mondays.alias("week_start"))


def _active_by_week(
    weekly: DataFrame, logs: DataFrame, season: Season, weeks: Weeks
) -> DataFrame:
    """Return the squad report candidates for each Monday, with their recent ``xtotal``.

    Players on multiple rosters in a league are shortlisted per team, using only the matches
    involving that team. All other players use their league-level status from ``weekly``.
    """
    rosters = TEAM_ROSTERS.distinct(season.rosters(), "player_name")
    roster_counts = rosters.groupBy(PLAYER).agg(count("*").alias("rosters"))
    named_players = rosters.filter(isnotnull("player_name")).drop("player_name")
    members = materialize(lookup(named_players, roster_counts, PLAYER))
    single_roster = members.filter("rosters = 1")
    multi_roster = members.filter("rosters > 1")

    roster_key = list(TEAM_ROSTERS.key)
    entries = prefilter(
        _select_log_entries(logs, "league", "h_team", "a_team"),
        multi_roster.select(PLAYER),
    )
    involves_team = col("team").isin(col("h_team"), col("a_team"))
    by_team = _weekly_totals(
        lookup(entries.distinct(), multi_roster, PLAYER).filter(involves_team),
        roster_key,
    )
    snapshots = (
        lookup(weekly, single_roster, PLAYER),
        _with_shortlist_status(by_team, roster_key),
    )
    shortlists = (
        _forward_fill_weeks(df.filter("on_roster_shortlist"), roster_key, weeks)
        for df in snapshots
    )
    shortlisted = materialize(reduce(DataFrame.union, shortlists))

    window_size = players.ROSTER_FORM_MATCHES

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "xtotal": strict_sum(
                expected_total(), window.rowsBetween(1 - window_size, 0)
            ),
            "next_day": lead("day").over(window),
        }

    career_logs = prefilter(
        _select_log_entries(season.logs()), shortlisted.select("player_id").distinct()
    )
    career_logs, by_date = distinct_in_order(
        career_logs, ["player_id"], players.date_order()
    )
    form = (
        by_date.with_neighbours(career_logs, window_size, build_form_columns)
        .withColumn("week_start", weeks.each(after="day", through="next_day"))
        .withColumn("days_since_last_match", days_since("day", col("week_start")))
    )
    active = picks.filter_recently_active(form).select(
        "player_id", "week_start", "xtotal"
    )
    return _with_week_league_key(
        shortlisted.join(active.hint("merge"), ["player_id", "week_start"])
    )


def _schedules_by_week(
    history: DataFrame, fixtures: DataFrame, weeks: Weeks
) -> list[DataFrame]:
    """Return each Monday's base and venue schedules, keeping only the scores used to rank teams."""
    played, unplayed = run_concurrently(
        history.sparkSession,
        lambda: materialize(_with_week_league_key(_history_by_week(history, weeks))),
        lambda: materialize(_with_week_league_key(_fixtures_by_week(fixtures, weeks))),
    )

    def materialize_scores(totals: DataFrame, score_column: str) -> DataFrame:
        return materialize(
            schedule.split_valid_schedules(totals).rows.select(*TEAM, score_column)
        )

    base_totals = schedule.aggregate_schedule_totals(unplayed, teams.team_form(played))
    venue_totals = schedule.aggregate_venue_totals(
        unplayed, teams.weighted_team_form(played), _week_from_key()
    )
    return run_concurrently(
        history.sparkSession,
        lambda: materialize_scores(base_totals, "overall_opponent_defending_rating"),
        lambda: materialize_scores(venue_totals, "sum_of_defence_against"),
    )


def _history_by_week(history: DataFrame, weeks: Weeks) -> DataFrame:
    """Explode each match to the Mondays from when it was known until it left the form window."""
    window_size = teams.WEIGHTED_FORM_MATCHES
    dated = history.filter(isnotnull("known"))

    def build_expiry_column(window: WindowSpec) -> dict[str, Column]:
        following = window.rowsBetween(1, window_size)
        latest_known = F.max("known").over(following)
        return {
            "displaced_on": when(
                count("known").over(following) == window_size, latest_known
            )
        }

    with_expiry = GroupOrder(dated, TEAM, ["match_seq"]).with_neighbours(
        dated, window_size, build_expiry_column
    )
    mondays = weeks.each(after="known", through="displaced_on").alias("week_start")
    return TEAM_PAST_MATCHES.narrow(with_expiry, "h_a", "xg", "xga", "xpts", mondays)


def _fixtures_by_week(fixtures: DataFrame, weeks: Weeks) -> DataFrame:
    """Explode each fixture, as unplayed, to the Mondays when it could be in the lookahead window.

    A Monday is skipped if the league has no result to base ratings on yet, or if the preceding
    ``FIXTURES_AHEAD`` fixtures, in both kickoff order and list order, are all still upcoming.
    """
    lookahead = schedule.FIXTURES_AHEAD
    fixture_columns = ("kickoff", "side", "home_team", "away_team")

    def build_cutoff_column(name: str, window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(-lookahead, -1)
        return {
            name: when(
                count("day").over(preceding) == lookahead, F.min("day").over(preceding)
            )
        }

    dated = TEAM_MATCH_DATA.narrow(
        fixtures, *fixture_columns, "is_result", _kickoff_date()
    )
    first_results = (
        dated.filter("is_result")
        .groupBy("league")
        .agg(F.min("day").alias("first_result"))
    )
    with_cutoffs = deduplicated = dated.filter(
        isnotnull("day") | ~col("is_result")
    ).distinct()
    for name, order in (
        ("by_time", schedule.kickoff_order()),
        ("by_list", ["fixture_seq"]),
    ):
        group_order = GroupOrder(deduplicated, TEAM, order)
        with_cutoffs = group_order.with_neighbours(
            with_cutoffs, lookahead, partial(build_cutoff_column, name)
        )

    cutoff = when(
        isnotnull("by_time") & isnotnull("by_list"), least("by_time", "by_list")
    )
    mondays = weeks.each(
        after=greatest("first_result", date_sub(cutoff, 1)),
        through=when(~col("is_result").eqNullSafe(False), col("day")),
    )
    return lookup(with_cutoffs, first_results, ["league"]).select(
        *TEAM_MATCH_DATA.key,
        *fixture_columns,
        lit(False).alias("is_result"),
        mondays.alias("week_start"),
    )


def _kickoff_date() -> Column:
    return as_date(kickoff_time("kickoff")).alias("day")


def _with_week_league_key(df: DataFrame) -> DataFrame:
    return df.withColumn("league", concat_ws(" ", "week_start", "league"))


def _week_from_key() -> Column:
    return substring_index("league", " ", 1)


def _league_from_key() -> Column:
    return substr("league", length(_week_from_key()) + 2)
