"""End-to-end job tests on small synthetic datasets with hand-calculated expected results."""

import math
from collections.abc import Callable
from datetime import date, datetime

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import RAW_TABLES, write_table
from touchline.analysis import jobs as analysis
from touchline.form import jobs as form
from touchline.ingest import steps
from touchline.models import jobs as models
from touchline.plans import jobs as plans
from touchline.quality import jobs as quality
from touchline.reports import jobs as reports
from touchline.sources import tables
from touchline.sources.screened import RejectedInputError

HISTORY = tables.TEAM_PAST_MATCHES
FIXTURES = tables.TEAM_MATCH_DATA
TOTALS = tables.SEASON_PLAYERS
ROSTERS = tables.TEAM_ROSTERS
LOGS = tables.PLAYER_MATCHES


@pytest.fixture
def given(tmp_path) -> Callable[..., str]:
    """Create empty raw tables and provide a writer that fills one and returns the data directory."""
    for table in RAW_TABLES:
        write_table(tmp_path, table, [])

    def write_rows(
        table: tables.RawTable, columns: str, *rows: tuple, **defaults
    ) -> str:
        records = (
            {"league": "North", **defaults, **dict(zip(columns.split(), row))}
            for row in rows
        )
        write_table(tmp_path, table, records)
        return str(tmp_path)

    return write_rows


def january(day: int, hour: int = 15) -> datetime:
    return datetime(2025, 1, day, hour)


def kickoff(day: int) -> str:
    return str(january(day))


def test_rolling_team_form(spark, given):
    rows = [
        (0, "h", 4.0, 1.0),
        (2, "a", 1.0, 2.0),
        (3, "h", 2.0, 3.0),
        (7, "a", 3.0, None),
    ]
    data_dir = given(HISTORY, "match_seq h_a xg xga", *rows, rows[1], team="A")
    assert_rows(
        form.rolling_team_form(spark, data_dir, matches=3),
        "match_seq span_matches attacking_rating defending_rating",
        *[(0, 1, None, None), (2, 2, 5.0, 3.0), (3, 3, 4.0, 4.0), (7, 3, 4.0, None)],
    )


def test_rolling_player_form(spark, given):
    rows = [
        (0, "2025-01-08", 90, 1.0),
        (1, "2025-01-10", 30, 0.5),
        (4, "2025-01-03", None, 0.0),
    ]
    data_dir = given(
        LOGS, "match_seq match_date minutes_played xg", *rows, player_id="1", xa=0.25
    )
    assert_rows(
        form.rolling_player_form(spark, data_dir, matches=2),
        "match_seq span_matches total_minutes_played xtotal rest_days",
        *[(0, 2, 120.0, 2.0, -2), (1, 2, None, 1.0, 7), (4, 1, None, 0.25, None)],
    )


def test_prematch_form_ignores_matches_at_the_same_time(spark, given):
    data_dir = given(
        FIXTURES,
        "fixture_seq team away_team kickoff xgoals_home xgoals_away",
        (0, "A", "B", kickoff(1), "2", "1"),
        (1, "B", "A", kickoff(8), "3", "0"),
        (2, "A", "B", kickoff(8), "1", "5"),
        (3, "A", "B", kickoff(9), "9", "9"),
        **{"side": "h", "is_result": True, "goals_home": "1", "goals_away": "0"},
    )
    assert_rows(
        form.prematch_form(spark, data_dir),
        "fixture_seq home_matches home_xg_for away_xg_for",
        *[(0, 0, None, None), (1, 1, 1.0, 2.0), (2, 1, 2.0, 1.0), (3, 3, 1.0, 3.0)],
    )


@pytest.fixture
def two_teams(given) -> str:
    """Create a dataset where A has xG 3 + 1 and xGA 1 + 1, and B has xG 1 + 1 and xGA 5 + 1."""
    history = [("A", 0, "h", 3.0, 1.0), ("A", 1, "a", 1.0, 1.0)]
    history += [("B", 0, "a", 1.0, 1.0), ("B", 1, "h", 1.0, 5.0)]
    given(HISTORY, "team match_seq h_a xg xga", *history)
    given(
        FIXTURES,
        "team fixture_seq kickoff side home_team away_team",
        ("A", 0, kickoff(26), "h", "A", "B"),
        ("A", 1, kickoff(20), "a", "B", "A"),
        ("B", 0, kickoff(10), "a", "A", "B"),
        ("C", 0, "TBC", "h", "C", "Nobody"),
        ("C", 1, kickoff(27), "a", "A", "C"),
        is_result=False,
    )
    squads = [
        ("North", "1", "A"),
        ("South", "1", "Z"),
        ("North", "2", "B"),
        ("North", "3", "B"),
    ]
    given(
        TOTALS,
        "league player_id team_title",
        *squads,
        player_name="P",
        games=4,
        xg=1.0,
        xa=0.0,
    )
    return given(
        LOGS,
        "player_id match_seq match_date h_team a_team xg",
        ("1", 0, "2025-01-04", "B", "A", 1.0),
        ("1", 1, "2025-01-01", "A", "C", 0.0),
        ("2", 0, "2025-01-04", "B", "C", 2.0),
        ("3", 0, "2025-01-04", "B", "A", None),
        xa=0.0,
    )


def test_player_projection(spark, two_teams):
    # The mean defending rating is 4. Player 1 averages 0.5 xG + xA and faces opponents rated 6 and
    # 6; player 2 averages 2 and faces an opponent rated 2.
    assert_rows(
        reports.player_projection(spark, two_teams),
        "player_id fixtures projected_xtotal place",
        *[("1", 2, 1.5, 1), ("2", 1, 1.0, 2), ("3", 1, None, 3)],
    )


def test_world_form_leaders(spark, two_teams):
    leaders = reports.world_form_leaders(spark, two_teams)
    assert_rows(leaders, "place league player_id", (1, "North", "2"), (2, "North", "1"))


def test_fixture_ticker(spark, two_teams):
    assert_rows(
        reports.fixture_ticker(spark, two_teams),
        "team fixture_no venue opponent overdue opponent_known opponent_defending_rating",
        ("A", 1, "Away", "B", False, True, 6.0),
        ("A", 2, "Home", "B", False, True, 6.0),
        ("B", 1, "Away", "A", True, True, 2.0),
        ("C", 1, "Away", "A", False, True, 2.0),
        ("C", 2, "Home", "Nobody", None, False, None),
    )


def test_blank_and_double_weeks(spark, two_teams):
    first_week = date(2025, 1, 20)
    second_week = date(2025, 1, 27)
    assert_rows(
        reports.blank_and_double_weeks(spark, two_teams),
        "team week_start week_kind",
        *[
            ("A", first_week, "double"),
            ("B", first_week, "blank"),
            ("C", first_week, "blank"),
        ],
        *[("A", second_week, "blank"), ("B", second_week, "blank")],
    )


def test_record_against_next_opponent(spark, two_teams):
    last_meeting = date(2025, 1, 4)
    assert_rows(
        reports.record_against_next_opponent(spark, two_teams),
        "player_id opponent meetings xg last_meeting",
        *[
            ("1", "B", 1, 1.0, last_meeting),
            ("2", "A", 0, 0.0, None),
            ("3", "A", 1, 0.0, last_meeting),
        ],
    )


def test_match_odds(spark, two_teams):
    (odds,) = models.match_odds(spark, two_teams).collect()
    assert (odds.home_team, odds.away_team, odds.home_rate, odds.away_rate) == (
        "A",
        "B",
        2,
        1,
    )
    # Outcome probabilities follow the Skellam distribution with Poisson means 2 and 1.
    assert odds[6:] == pytest.approx(
        (0.6057, 0.2117, 0.1826, math.exp(-1), math.exp(-2)), abs=1e-4
    )


def test_fixture_versions(spark, given):
    fixture_key = {"team": "A", "fixture_seq": 0}
    given(FIXTURES, "kickoff updated_at", ("noon", january(1)), **fixture_key)
    updates = [
        (1, "dusk", january(1)),
        (2, "noon", january(2)),
        (3, "dusk", january(3)),
    ]
    data_dir = given(
        tables.FIXTURE_UPDATES, "update_id kickoff updated_at", *updates, **fixture_key
    )
    assert_rows(
        plans.fixture_versions(spark, data_dir),
        "version_no kickoff valid_from valid_to",
        (1, "dusk", january(1), january(1)),
        (2, "noon", january(1), january(3)),
        (3, "dusk", january(3), None),
    )


def test_audit_raw_tables(spark, given):
    given(LOGS, "player_id match_seq xg xa", ("1", 5, 1.0, None), ("2", 0, 1.0, 1.0))
    given(
        HISTORY,
        "match_seq h_a",
        (0, "h"),
        (3, "H"),
        (3, "H"),
        team="A",
        xg=1.0,
        xga=1.0,
    )
    fixtures = [("A", 1, "TBC"), ("B", 0, kickoff(1))]
    data_dir = given(FIXTURES, "team fixture_seq kickoff", *fixtures, is_result=True)
    assert_rows(
        quality.audit_raw_tables(spark, data_dir),
        "table_name row_count repeated_rows entities incomplete_rows missing_positions",
        ("player_matches", 2, 0, 2, 1, None),
        ("team_past_matches", 3, 1, 1, 1, 2),
        ("team_match_data", 2, 0, 2, 1, 1),
    )


def test_fixture_mirror_check(spark, given):
    listings = [("A", "sound", "1"), ("B", "sound", "1"), ("A", "differs", "1")]
    listings += [
        ("B", "differs", "2"),
        ("A", None, "1"),
        ("A", "twice", "1"),
        ("A", "twice", "1"),
    ]
    rows = ((seq, *listing) for seq, listing in enumerate(listings))
    teams = {"home_team": "A", "away_team": "B"}
    data_dir = given(FIXTURES, "fixture_seq team kickoff goals_home", *rows, **teams)
    assert_rows(
        quality.fixture_mirror_check(spark, data_dir),
        "kickoff listings problem",
        *[
            ("differs", 2, "conflict"),
            (None, 1, "one_sided"),
            ("twice", 2, "ambiguous"),
        ],
    )


def test_reconcile_team_results(spark, given):
    given(
        HISTORY,
        "team scored missed",
        ("A", 2, 1),
        ("B", 1, 2),
        ("C", 0, None),
        match_seq=0,
    )
    fixtures = [("A", "a", "1", "2"), ("B", "h", "n/a", "2")]
    data_dir = given(
        FIXTURES, "team side goals_home goals_away", *fixtures, is_result=True
    )
    assert_rows(
        quality.reconcile_team_results(spark, data_dir),
        "team history_scored fixture_matches fixture_scored fixture_missed agrees",
        *[("A", 2, 1, 2, 1, True), ("B", 1, 1, 0, 2, False), ("C", 0, 0, 0, 0, False)],
    )


def test_reconcile_player_totals(spark, given):
    totals = [
        ("close", 1, 0.50004),
        ("off", 1, 0.5001),
        ("idle", 0, 0.0),
        ("old", 1, 0.5),
    ]
    given(TOTALS, "player_id games xg", *totals, goals=0)
    logs = [(player, "2024-06-01") for player in ("close", "off", "new")] + [
        ("old", "2024-05-31")
    ]
    data_dir = given(LOGS, "player_id match_date", *logs, match_seq=0, xg=0.5)
    assert_rows(
        quality.reconcile_player_totals(spark, data_dir),
        "player_id problem games log_games",
        *[
            ("off", "differs", 1, 1),
            ("old", "no_log", 1, None),
            ("new", "no_totals", None, 1),
        ],
    )


def test_league_table(spark, given):
    rows = [
        ("A", 0, 1, 0, 1.0),
        ("A", 1, None, 0, 3.0),
        ("B", 0, 3, 2, 0.5),
        ("C", 0, 0, 0, 2.0),
    ]
    assert_rows(
        analysis.league_table(
            spark, given(HISTORY, "team match_seq scored missed xpts", *rows)
        ),
        "team played points xpts place xpts_place",
        *[("B", 1, 3, 0.5, 1, 3), ("A", 1, 3, 1.0, 2, 2), ("C", 1, 1, 2.0, 3, 1)],
    )


def test_result_streaks(spark, given):
    scores = [(0, 1, 0), (3, 2, 1), (4, 1, 1), (5, None, 0), (6, 1, 0)]
    data_dir = given(HISTORY, "match_seq scored missed", *scores, team="A")
    streaks = ("wins", "unbeaten", "clean_sheets")
    columns = " ".join(
        f"{prefix}_{streak}" for prefix in ("longest", "current") for streak in streaks
    )
    assert_rows(analysis.result_streaks(spark, data_dir), columns, (2, 3, 2, 1, 1, 2))


def test_per_90_percentiles(spark, given):
    data_dir = given(
        TOTALS,
        "league player_id positions minutes_played xg",
        *[("North", "1", "F S", 450, 5.0), ("North", "2", "F", 900, 10.0)],
        *[("North", "3", "F", 900, 5.0), ("South", "4", "F", 900, 20.0)],
        *[("North", "5", "F", 449, 9.0), ("North", "6", "D", 900, 0.0)],
        xa=0.0,
    )
    assert_rows(
        analysis.per_90_percentiles(spark, data_dir),
        "player_id xtotal_per_90 league_percentile world_percentile",
        *[("1", 1.0, 1.0, 0.75), ("2", 1.0, 1.0, 0.75), ("3", 0.5, 1 / 3, 0.25)],
        *[("4", 2.0, 1.0, 1.0), ("6", 0.0, 1.0, 1.0)],
    )


def test_player_attack_share(spark, given):
    rows = [
        ("A", "1", "2"),
        ("A", "2", "5"),
        ("A", "3", "3"),
        ("A", "4", "n/a"),
        ("B", "5", "0"),
    ]
    assert_rows(
        analysis.player_attack_share(
            spark, given(ROSTERS, "team player_id xg", *rows, xa="0")
        ),
        "player_id team_share place running_share is_core",
        *[
            ("2", 0.5, 1, 0.5, True),
            ("3", 0.3, 2, 0.8, False),
            ("1", 0.2, 3, 1.0, False),
        ],
        ("5", None, 1, None, False),
    )


def test_fit_rating_weights(spark, given):
    # With one example per weight, each fitted weight is midway between its fixed and observed values.
    rows = [(0, 1.0, 0.0, 2.0), (1, 0.0, 1.0, 0.0), (2, 5.0, None, 9.0)]
    data_dir = given(LOGS, "match_seq xg xa goals", *rows, player_id="1", assists=0.0)
    assert_rows(
        models.fit_rating_weights(spark, data_dir),
        "examples xg_weight xa_weight fitted_error fixed_error",
        (2, 1.6, 0.5, (0.4**2 + 0.5**2) / 2, (0.8**2 + 1) / 2),
    )


def test_form_settings_backtest(spark, given):
    rows = [(0, "h", 2.0), (1, "a", 1.0), (2, "h", 4.0), (3, "a", 1.0), (4, "h", 5.0)]
    data_dir = given(HISTORY, "match_seq h_a xg", *rows, team="A", xga=1.0)
    assert_rows(
        analysis.form_settings_backtest(spark, data_dir).filter("cases > 0"),
        "span_matches weight_pct cases attack_error defence_error",
        *[(4, 100, 1, 5 - (3 + 1) / 2, 0.0), (4, 130, 1, 5 - (3 + 1.3) / 2.3, 0.0)],
    )


def test_form_picks_backtest(spark, given):
    # Of the 21 players, only the one with zero xG is not picked. That player then scores five goals.
    match_dates = ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-05", "2025-01-12"]
    rows = [
        (str(player), 4 - i, day, float(player), 1.0 if player else 5.0)
        for player in range(21)
        for i, day in enumerate(match_dates)
    ]
    data_dir = given(
        LOGS, "player_id match_seq match_date xg goals", *rows, xa=0.0, assists=0.0
    )
    assert_rows(
        analysis.form_picks_backtest(spark, data_dir),
        "week_start candidates picks pick_returns other_returns",
        (date(2025, 1, 6), 21, 20, 20.0, 5.0),
    )


def test_fixture_picks_backtest_handles_undated_result_and_transfer(
    spark, given, warehouse
):
    matches = [
        ("TBC", "A", "B", 1, 0),
        ("2024-12-21 15:00:00", "B", "A", 2, 0),
        ("2025-01-11 15:00:00", "A", "B", 3, 0),
    ]
    history, listings = [], []
    for seq, (kickoff_time, home, away, *goals) in enumerate(matches):
        history += [(home, seq, "h", *goals), (away, seq, "a", *goals[::-1])]
        fixture = (seq, kickoff_time, home, away, *map(str, goals))
        listings += [(home, "h", *fixture), (away, "a", *fixture)]
    given(HISTORY, "team match_seq h_a scored missed", *history, xg=1.0, xga=1.0)
    columns = "team side fixture_seq kickoff home_team away_team goals_home goals_away"
    given(FIXTURES, columns, *listings, is_result=True)
    # The transferred player has 3 xG per team, too low for either shortlist; the other has 5 xG.
    rosters = [("A", "mover"), ("B", "mover"), ("A", "stayer")]
    given(ROSTERS, "team player_id", *rosters, player_name="P")
    data_dir = given(
        LOGS,
        "player_id match_seq match_date h_team xg goals",
        *[
            ("mover", 1, "2024-12-01", "A", 3.0, 0.0),
            ("mover", 0, "2024-12-22", "B", 3.0, 0.0),
        ],
        *[
            ("stayer", 1, "2024-12-22", "A", 5.0, 0.0),
            ("stayer", 0, "2024-12-26", "A", 0.0, 2.0),
        ],
        **{"a_team": "Guests", "xa": 0.0},
    )
    results = analysis.fixture_picks_backtest(spark, data_dir, warehouse.root)
    assert_rows(
        results.filter("report = 'squad_picks'"),
        "week_start picks goals",
        *[
            (date(2024, 12, 23), 1, 2.0),
            (date(2024, 12, 30), 1, 0.0),
            (date(2025, 1, 6), 1, 0.0),
        ],
    )
    known_date = date(2024, 12, 21)
    undated = warehouse.table("undated_matches").read()
    assert_rows(
        undated, "team match_seq known", ("A", 0, known_date), ("B", 0, known_date)
    )


def test_player_absence_impact(spark, given):
    given(
        HISTORY,
        "match_seq xg",
        *enumerate([1.0, 2.0, 3.0, 4.0, 6.0, 9.0]),
        team="A",
        xga=1.0,
    )
    match_dates = enumerate(map(january, [1, 5, 10, 15, 17]))
    given(tables.TEAM_MATCH_DATES, "match_seq kickoff_at", *match_dates, team="A")
    # The player is on loan at B during the second match, overlapping the open-ended spell at A.
    spells = [(1, "A", january(1, 0), None), (2, "B", january(3, 0), january(10, 0))]
    given(
        tables.PLAYER_SPELLS, "spell_id team joined_at left_at", *spells, player_id="1"
    )
    data_dir = given(LOGS, "match_seq match_date", (0, "2025-01-10"), player_id="1")
    assert_rows(
        analysis.player_absence_impact(spark, data_dir),
        "team matches_with matches_without xg_with xg_without missed_in_a_row",
        ("A", 1, 3, 3.0, (1 + 4 + 6) / 3, 2),
    )


def test_union_shortlists_and_shortlist_size(spark, given):
    totals = [
        ("North", "1", 4),
        ("North", "2", 4),
        ("North", "2", 4),
        ("South", "3", 3),
    ]
    given(TOTALS, "league player_id games", *totals, team_title="A", xg=1.0, xa=0.0)
    rosters = [
        ("A", "1", "5"),
        ("B", "1", "6"),
        ("A", "4", "5"),
        ("A", "5", "3"),
        ("B", "5", "3"),
    ]
    data_dir = given(ROSTERS, "team player_id xg", *rosters, xa="0")
    assert_rows(
        reports.union_shortlists(spark, data_dir),
        "origin player_id team games xtotal",
        *[("season", "1", "A", 4, None), ("season", "2", "A", 4, None)],
        *[("roster", "1", "A", None, 5.0), ("roster", "1", "B", None, 6.0)],
        ("roster", "4", "A", None, 5.0),
    )
    assert_rows(
        reports.shortlist_size(spark, data_dir),
        "league season_shortlist roster_shortlist on_both crawl_seconds",
        *[("North", 2, 2, 1, 9), ("South", 0, 0, 0, 0)],
    )


def test_cast_metrics_distinguishes_malformed_scores_from_nulls(spark, given):
    rows = [(0, None, None), (1, "1.5", "1,5"), (2, " 2", "1.5")]
    data_dir = given(FIXTURES, "fixture_seq goals_home xgoals_away", *rows, team="A")
    assert_rows(
        steps.cast_metrics(spark, data_dir),
        "fixture_seq goals_home xgoals_away bad_fields",
        *[
            (0, None, None, []),
            (1, None, None, ["goals_home", "xgoals_away"]),
            (2, 2, 1.5, []),
        ],
    )
    with pytest.raises(RejectedInputError, match="1 fixtures have malformed scores"):
        steps.cast_metrics(spark, data_dir, strict=True)
