"""Tests on a synthetic league small enough to calculate the expected results by hand."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import make_df, write_table
from touchline.form import players, schedule, teams
from touchline.form.matches import validate_listings, split_valid_listings
from touchline.quality.jobs import corrected_schedule_strength
from touchline.reports import leaders, picks
from touchline.reports.teams import get_easiest_schedules
from touchline.sources.tables import (
    PLAYER_MATCHES,
    SEASON_PLAYERS,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
    TEAM_ROSTERS,
)

AS_OF = datetime(2023, 10, 24, 12)
ALPHA, BETA, GAMMA = "Alpha City", "Beta", "Gamma"


@pytest.fixture
def history(spark):
    return make_df(
        spark,
        TEAM_PAST_MATCHES,
        "team match_seq h_a xg xga xpts",
        (ALPHA, 0, "h", 4.0, 4.0, 1.0),
        (ALPHA, 1, "a", 1.0, 2.0, 0.5),
        (ALPHA, 2, "h", 2.0, 0.5, 2.5),
        (ALPHA, 3, "a", 0.5, 1.0, 1.0),
        (ALPHA, 4, "h", 1.5, 1.0, 2.0),
        (ALPHA, 5, "a", 1.5, 1.5, 1.5),
        (ALPHA, 6, "h", 2.5, 1.5, 2.0),
        (ALPHA, 6, "h", 2.5, 1.5, 2.0),
        (BETA, 0, "h", 1.0, 2.0, 0.5),
        (BETA, 1, "a", 0.5, 3.0, 0.25),
        (GAMMA, 0, "h", 1.0, 0.5, 2.0),
    )


@pytest.fixture
def fixtures(spark):
    return make_df(
        spark,
        TEAM_MATCH_DATA,
        "team fixture_seq kickoff is_result side home_team away_team",
        (ALPHA, 0, "2023-10-01 15:00:00", True, "h", ALPHA, BETA),
        (ALPHA, 1, "2023-10-20 15:00:00", False, "a", BETA, ALPHA),
        (ALPHA, 2, "2023-10-24 20:00:00", False, "h", ALPHA, BETA),
        (BETA, 0, "2023-10-20 15:00:00", False, "h", BETA, ALPHA),
        (BETA, 1, "2023-10-24 20:00:00", False, "a", ALPHA, BETA),
        (BETA, 2, "2023-11-04 15:00:00", False, "a", GAMMA, BETA),
        (GAMMA, 0, "2023-11-04 15:00:00", False, "h", GAMMA, BETA),
    )


def test_team_form_uses_last_six_matches_and_ratings_require_both_venues(history):
    assert_rows(
        teams.team_form(history),
        "team xg xga xpts defending_rating attacking_rating",
        (ALPHA, 9.0, 7.5, 9.5, 2.5, 3.0),
        (BETA, 1.5, 5.0, 0.75, 5.0, 1.5),
        (GAMMA, 1.0, 0.5, 2.0, None, None),
    )


def test_weighted_form_uses_last_eight_matches(history):
    assert_rows(
        teams.weighted_team_form(history),
        "team xg xga xpts defending_rating attacking_rating",
        (ALPHA, 13.0, 11.5, 10.5, 3.775, 3.8),
        (BETA, 1.5, 5.0, 0.75, 5.6, 1.65),
        (GAMMA, 1.0, 0.5, 2.0, None, None),
    )


def test_schedules_include_overdue_fixtures_and_propagate_null_ratings(
    history, fixtures
):
    schedules = schedule.split_valid_schedules(
        schedule.aggregate_schedule_totals(fixtures, teams.team_form(history))
    )
    assert_rows(
        schedules.rows,
        "team opponents overall_opponent_defending_rating overall_opponent_attacking_rating",
        (ALPHA, [BETA, BETA], 10.0, 3.0),
        (BETA, [ALPHA, ALPHA, GAMMA], None, None),
        (GAMMA, [BETA], 5.0, 1.5),
    )
    assert_rows(
        get_easiest_schedules(schedules.rows, 2), "place team", (1, BETA), (2, ALPHA)
    )
    nulls_last_df = get_easiest_schedules(schedules.rows, 2, unrated_first=False)
    assert_rows(nulls_last_df, "place team", (1, ALPHA), (2, GAMMA))


def test_venue_schedules_exclude_overdue_and_include_upcoming_same_day_fixtures(
    history, fixtures
):
    assert_rows(
        schedule.aggregate_venue_totals(
            fixtures, teams.weighted_team_form(history), AS_OF
        ),
        "team home_or_away sum_of_defence_against sum_of_attack_against attacking_rating",
        (ALPHA, ["Home"], 3.0, 0.5, 2.5),
        (BETA, ["Away", "Away"], 2.25, 3.5, 1.0),
        (GAMMA, ["Home"], 3.0, 0.5, 1.0),
    )


def test_only_venue_schedule_requires_own_team_form(history, fixtures):
    form_df = teams.team_form(history.filter(col("team") != GAMMA))
    overall = schedule.split_valid_schedules(
        schedule.aggregate_schedule_totals(fixtures, form_df)
    )
    assert_rows(overall.rejects, "team unknown_names", (BETA, [GAMMA]))
    by_venue = schedule.split_valid_schedules(
        schedule.aggregate_venue_totals(fixtures, form_df, AS_OF)
    )
    assert_rows(
        by_venue.rejects, "team unknown_names", (BETA, [GAMMA]), (GAMMA, [GAMMA])
    )


def test_corrects_misspelled_opponent_but_not_new_team(
    spark, history, fixtures, tmp_path
):
    rows = collect_rows(fixtures)
    rows[1]["home_team"], rows[6]["away_team"] = " BETTA", "Zeta"
    write_table(tmp_path, TEAM_MATCH_DATA, [*rows, rows[2] | {"team": "Zeta"}])
    write_table(tmp_path, TEAM_PAST_MATCHES, collect_rows(history))
    assert_rows(
        corrected_schedule_strength(spark, str(tmp_path)),
        "team opponents overall_opponent_defending_rating",
        (ALPHA, [BETA, BETA], 10.0),
        (BETA, [ALPHA, ALPHA, GAMMA], None),
        ("Zeta", [BETA], 5.0),
    )


def test_shortlist_thresholds_are_exclusive(spark):
    rows = [
        ("1", 8, 3.0, 1.5),
        ("2", 3, 3.0, 1.0),
        ("3", 5, 0.5, 0.5),
        ("4", 4, 0.5, 0.5),
    ]
    totals_df = make_df(
        spark, SEASON_PLAYERS, "player_id games xg xa", *rows, ("5", 0, 0.0, 0.0)
    )
    assert_rows(players.season_shortlist(totals_df), "player_id", ("1",), ("4",))
    leaders_df = leaders.attacking_leaders(totals_df, 3)
    assert_rows(
        leaders_df,
        "place player_id attacking_rating",
        (1, "1", 5.1),
        (2, "2", 4.6),
        (3, "3", 1.1),
    )

    raw_rows = [
        ("1", "3", " 1.5 "),
        ("2", "3", "1"),
        ("3", "9", "n/a"),
        ("4", "9", None),
    ]
    parsed = players.roster_totals(
        make_df(spark, TEAM_ROSTERS, "player_id xg xa", *raw_rows, team=BETA)
    )
    assert_rows(players.roster_shortlist(parsed.rows), "player_id xtotal", ("1", 4.5))
    assert_rows(parsed.rejects, "player_id xa", ("3", "n/a"))


def test_player_form_counts_matches_at_a_former_club(spark):
    match_logs_df = make_df(
        spark,
        PLAYER_MATCHES,
        "player_id match_seq match_date h_team a_team minutes_played xg xa",
        ("1", 0, "2023-10-10", ALPHA, BETA, 90.0, 0.5, 0.25),
        ("1", 1, "2023-10-01", GAMMA, ALPHA, 90.0, 0.25, 0.0),
        ("1", 2, "2023-09-24", ALPHA, GAMMA, 60.0, 0.25, 0.25),
        ("1", 3, "2023-09-17", BETA, ALPHA, 90.0, 0.5, 0.0),
        ("1", 4, "2023-09-10", ALPHA, BETA, 30.0, 0.0, 0.25),
        ("1", 5, "2023-09-03", "Old Club", "Other", 90.0, 0.5, 0.25),
        ("1", 6, "2023-08-27", "Other", "Old Club", 90.0, 1.0, 0.5),
        ("4", 0, "2023-10-09", BETA, GAMMA, 45.0, 0.25, 0.25),
    )
    shortlist = [("North", "1", "One", ALPHA), ("North", "4", "Four", BETA)]
    recent_df = players.recent_matches(
        spark.createDataFrame(shortlist, players.IDENTITY_COLUMNS), match_logs_df
    )
    form_df = players.player_form(recent_df, AS_OF)
    assert_rows(
        form_df,
        "number_of_matches avg_minutes_played xtotal team_played_against days_since_last_match",
        (6, 75.0, 3.0, [BETA, GAMMA, GAMMA, BETA, BETA, "Old Club"], 14),
        (6, 45.0, 0.5, [GAMMA], 15),
    )
    assert_rows(picks.filter_recently_active(form_df), "player_id", ("1",))


def test_squad_report_selects_lowest_or_highest_xtotal(spark):
    rows = [("North", BETA, str(xtotal), float(xtotal)) for xtotal in (4, 3, 2, 1)]
    form_df = spark.createDataFrame(rows, ["league", "team", "player_id", "xtotal"])
    assert_rows(
        picks.select_players_per_team(form_df), "xtotal", (3.0,), (2.0,), (1.0,)
    )
    assert_rows(
        picks.select_players_per_team(form_df, pick="highest"),
        "xtotal",
        (4.0,),
        (3.0,),
        (2.0,),
    )
    with pytest.raises(ValueError, match="lowest"):
        picks.select_players_per_team(form_df, pick="best")


def test_invalid_match_listings_are_rejected_with_reason(spark):
    kickoff = "2023-10-01 15:00:00"
    listings_df = make_df(
        spark,
        TEAM_MATCH_DATA,
        "fixture_seq team away_team kickoff goals_home",
        (0, BETA, ALPHA, kickoff, " 2"),
        (1, ALPHA, BETA, "TBC", "2"),
        (2, ALPHA, BETA, kickoff, "-1"),
        (3, ALPHA, "beta", kickoff, "2"),
        (4, ALPHA, ALPHA, kickoff, "2"),
        **{
            "side": "h",
            "is_result": True,
            "goals_away": "1",
            "xgoals_home": "1",
            "xgoals_away": "0",
        },
    )
    matches = split_valid_listings(validate_listings(listings_df))
    assert_rows(matches.rows, "home_team goals_home winner", (BETA, 2, "h"))
    reasons = ["bad_kickoff", "bad_goals_home", "unknown_opponent", "plays_itself"]
    assert_rows(matches.rejects, "fixture_seq reason", *enumerate(reasons, start=1))
