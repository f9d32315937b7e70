"""Empty input returns an empty, typed result, including for ML, iterative and stateful jobs."""

import pytest

from touchline.cli import JOBS


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_players",
        "archive_player_matches",
        "best_squad",
        "comparable_team_groups",
        "elo_ratings",
        "fixture_picks",
        "home_advantage_rollup",
        "match_result_model",
        "player_absence_impact",
        "player_output_forecast",
        "player_style_clusters",
        "season_outlook",
        "similar_players",
        "stream_fixture_upsert",
        "stream_result_surprises",
    ],
)
def test_empty_input_returns_empty_typed_result(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert result_df.collect() == [] and "void" not in dict(result_df.dtypes).values()


def test_backtest_reports_every_form_setting_on_empty_input(spark, empty_dir):
    rows = JOBS["form_settings_backtest"](spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(0, None, None)] * 8
