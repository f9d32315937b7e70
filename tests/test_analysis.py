from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import size

from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.plain import edit_distance
from tests.support.tables import read_rows
from touchline.analysis import jobs, sketches
from touchline.functions.dates import Weeks
from touchline.quality import jobs as quality
from touchline.sources.tables import PLAYER_MATCHES, TEAM_MATCH_DATA, TEAM_PAST_MATCHES
from touchline.sql_definitions import build_query


def test_completed_weeks():
    expected = Weeks(date(2024, 6, 3), date(2025, 1, 6))
    assert Weeks.completed(date(2024, 6, 1), today=date(2025, 1, 18)) == expected
    assert Weeks.completed(date(2024, 6, 3), today=date(2025, 1, 13)) == expected


@pytest.mark.parametrize("data", ["awkward_dir", "larger_sample_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = defaultdict(dict)
    for row in read_rows(data_dir, PLAYER_MATCHES):
        if None not in (row["xg"], row["xa"]):
            values[row["league"]][row["player_id"], row["match_seq"]] = (
                row["xg"] + row["xa"]
            )
    estimated = jobs.approx_output_quantiles(spark, data_dir).collect()
    assert {row.league: row.appearances for row in estimated} == {
        k: len(v) for k, v in values.items()
    }
    for row in estimated:
        exact = np.array(list(values[row.league].values()))
        for name, probability in sketches.QUANTILES.items():
            assert (
                (exact < row[name]).mean() - 0.001
                <= probability
                <= (exact <= row[name]).mean() + 0.001
            )


@pytest.mark.parametrize("data", ["awkward_dir", "larger_sample_dir"])
def test_approx_active_player_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    players = defaultdict(set)
    for row in read_rows(data_dir, PLAYER_MATCHES):
        league = row["league"]
        month = row["match_date"][:7]
        for scope in (
            ("month", league, month),
            ("league", league, "all"),
            ("all", "all", "all"),
        ):
            players[scope].add(row["player_id"])
    estimated = {
        row[:3]: row.players
        for row in jobs.approx_active_players(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(
        {scope: len(player_ids) for scope, player_ids in players.items()}, rel=0.03
    )


@pytest.mark.parametrize("data", ["awkward_dir", "larger_sample_dir"])
def test_unknown_team_names(spark, request, data):
    data_dir = request.getfixturevalue(data)
    known_teams = defaultdict(set)
    for row in read_rows(data_dir, TEAM_PAST_MATCHES):
        known_teams[row["league"]].add(row["team"])
    fixtures = {
        tuple(row.values()): row for row in read_rows(data_dir, TEAM_MATCH_DATA)
    }
    unknown_counts = Counter(
        (row["league"], name)
        for row in fixtures.values()
        for name in {row["home_team"], row["away_team"]}
        - known_teams[row["league"]]
        - {None}
    )
    expected = []
    for (league, name), count in unknown_counts.items():
        distances = (
            (edit_distance(name.strip(" ").lower(), t.strip(" ").lower()), t)
            for t in known_teams[league]
        )
        distance, team = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append(
            {"league": league, "unknown_name": name, "fixtures": count}
            | {"suggestion": team, "distance": distance}
        )
    assert_same_rows(quality.unknown_team_names(spark, data_dir), expected)


def test_invalid_roster_rows_are_quarantined_with_raw_values(
    spark, awkward_dir, warehouse
):
    typed_df = quality.cast_roster_metrics(spark, awkward_dir, warehouse.root)
    is_valid = size("bad_fields") == 0
    assert_same_rows(
        warehouse.table("typed_rosters").read(),
        typed_df.filter(is_valid).drop("bad_fields"),
    )
    rejects_query = f"""
        SELECT DISTINCT r.*, bad_fields
        FROM team_rosters r
        JOIN ({build_query("cast_roster_metrics")}) USING (league, team, player_id)
        WHERE bad_fields <> []"""
    assert_same_rows(
        warehouse.table("typed_rosters_rejects").read(),
        connect_duckdb(awkward_dir).sql(rejects_query),
    )
