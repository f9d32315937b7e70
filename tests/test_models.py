import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, concat, lit

from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.support.tables import make_df, write_table
from touchline.defaults import HOLDOUT_START
from touchline.form.season import Season
from touchline.models import (
    adjusted,
    forecasts,
    goals,
    jobs,
    outlook,
    results,
    squad,
    styles,
)
from touchline.session import GROUP_ROWS_SETTING
from touchline.sources.scratch import materialize
from touchline.sources.tables import SEASON_PLAYERS
from touchline.sql_definitions import build_query


@pytest.fixture(scope="module")
def played(spark, awkward_dir):
    return materialize(Season(spark, awkward_dir).played_matches())


@pytest.fixture(scope="module")
def leagues(played) -> dict[str, list]:
    matches_by_league = defaultdict(list)
    for match in played.collect():
        matches_by_league[match.league].append(match)
    return matches_by_league


@pytest.fixture(
    params=[100_000, 35], ids=["each group in a task", "the largest across tasks"]
)
def either_route(request, spark, tiny_tasks):
    spark.conf.set(GROUP_ROWS_SETTING, request.param)


def match_counts(matches) -> Counter:
    return Counter(
        team for match in matches for team in (match.home_team, match.away_team)
    )


def test_elo_ratings(spark, awkward_dir, leagues, either_route):
    expected = []
    for league, matches in leagues.items():
        rating = dict.fromkeys(match_counts(matches), 1500.0)
        peak = dict(rating)
        for week in sorted({match.kickoff_at.isocalendar()[:2] for match in matches}):
            start_rating = dict(rating)
            for match in (m for m in matches if m.kickoff_at.isocalendar()[:2] == week):
                diff = (
                    start_rating[match.away_team] - start_rating[match.home_team] - 60
                )
                delta = 20 * (
                    {"h": 1, "d": 0.5, "a": 0}[match.winner]
                    - 1 / (1 + 10 ** (diff / 400))
                )
                rating[match.home_team] += delta
                rating[match.away_team] -= delta
            peak = {team: max(peak[team], rating[team]) for team in rating}
        expected += [
            {
                "league": league,
                "team": t,
                "matches": n,
                "rating": rating[t],
                "peak_rating": peak[t],
            }
            for t, n in match_counts(matches).items()
        ]
    assert_same_rows(jobs.elo_ratings(spark, awkward_dir), expected)


def test_opponent_adjusted_ratings(spark, awkward_dir, played, leagues, either_route):
    expected = []
    for league, matches in leagues.items():
        by_team = defaultdict(list)
        for m in matches:
            by_team[m.home_team].append((m.away_team, m.xgoals_home, m.xgoals_away))
            by_team[m.away_team].append((m.home_team, m.xgoals_away, m.xgoals_home))
        mean = sum(m.xgoals_home + m.xgoals_away for m in matches) / (2 * len(matches))
        ratings = [dict.fromkeys(by_team, 1.0)]
        for xg_index in [1, 2] * 20:
            opp_total = {
                team: sum(ratings[-1][row[0]] for row in rows)
                for team, rows in by_team.items()
            }
            xg_total = {
                team: sum(row[xg_index] for row in rows)
                for team, rows in by_team.items()
            }
            ratings.append(
                {
                    team: (xg_total[team] / mean + 1) / (opp_total[team] + 1)
                    for team in by_team
                }
            )
        expected += [
            {
                "league": league,
                "team": t,
                "matches": n,
                "attack": ratings[-2][t],
                "defence": ratings[-1][t],
            }
            for t, n in match_counts(matches).items()
        ]
    zero_xg_matches = played.withColumns(
        {
            "league": concat("league", lit(" 0")),
            "xgoals_home": lit(0.0),
            "xgoals_away": lit(0.0),
        }
    )
    assert_same_rows(jobs.opponent_adjusted_ratings(spark, awkward_dir), expected)
    ratings = adjusted.adjusted_ratings(played.union(zero_xg_matches), adjustments=1)
    assert {row.league for row in ratings.collect()} == set(leagues)


def assert_zero_gradient(matches, factors) -> None:
    """Assert that the gradient is zero, which marks the strictly concave objective's maximum."""
    fitted = {(row.league, row.team): row for row in factors}
    grad = {}
    for (league, team), row in fitted.items():
        grad[league, "base"], grad[league, "home"] = -np.log(
            [row.base_rate, row.home_factor]
        )
        grad[league, team, "attack"] = -math.log(row.attack_factor)
        grad[league, team, "defence"] = -math.log(row.defence_factor)
    for m in matches:
        home = fitted[m.league, m.home_team]
        away = fitted[m.league, m.away_team]
        for attacker, defender, goals_scored, is_home in (
            (home, away, m.goals_home, 1),
            (away, home, m.goals_away, 0),
        ):
            base_rate = attacker.base_rate * attacker.home_factor**is_home
            mean = base_rate * attacker.attack_factor * defender.defence_factor
            grad[m.league, "base"] += goals_scored - mean
            grad[m.league, "home"] += (goals_scored - mean) * is_home
            grad[m.league, attacker.team, "attack"] += goals_scored - mean
            grad[m.league, defender.team, "defence"] += goals_scored - mean
    assert max(map(abs, grad.values())) < 1e-5


def test_goal_model(
    spark, awkward_dir, played, leagues, either_route, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "touchline.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    factors = jobs.team_goal_model(spark, awkward_dir).collect()
    assert 1 <= len(list(tmp_path.glob("touchline/scratch-*"))) <= 4
    assert {(row.league, row.team): row.matches for row in factors} == {
        (league, team): count
        for league, matches in leagues.items()
        for team, count in match_counts(matches).items()
    }
    assert_zero_gradient(played.collect(), factors)


@pytest.mark.parametrize("goals_home", [0, 5000])
def test_goal_model_with_extreme_scores(played, goals_home):
    extreme_df = played.withColumns(
        {"goals_home": lit(goals_home), "goals_away": lit(0)}
    )
    assert_zero_gradient(
        extreme_df.collect(), goals.fit_goal_factors(extreme_df).collect()
    )


def test_season_simulation_approximates_exact_probabilities(spark, monkeypatch):
    points = {"A": 6, "B": 6, "C": 4, "D": 0, "Idle": 3}
    standings = [
        ("X", team, pts, rank) for rank, (team, pts) in enumerate(points.items(), 1)
    ]
    table = spark.createDataFrame(
        [*standings, ("Y", "A", 0, 1)], "league team points place".split()
    )
    matches = [
        ("A", "B", 0.2, 0.1, 0.2),
        ("C", "A", 0.6, 0.3, 0.1),
        ("B", "C", 0.1, 0.5, 0.4),
    ]
    matches += [("D", "C", 0.5, 0.2, 0.3), ("A", "B", 0.3, 0.3, 0.4)]
    odds = spark.createDataFrame(
        [
            ("X", seq, *match)
            for seq, match in enumerate([*matches, ("A", "A", 1.0, 0.0, 0.0)])
        ],
        "league fixture_seq home_team away_team p_home p_draw p_away".split(),
    )
    expected_points = Counter()
    p_first = Counter()
    p_last = Counter()
    for outcomes in product(range(3), repeat=len(matches)):
        final_points, probability = Counter(points), 1.0
        for (home, away, *probabilities), outcome in zip(matches, outcomes):
            probability *= probabilities[outcome] / sum(probabilities)
            final_points.update({home: (3, 1, 0)[outcome], away: (0, 1, 3)[outcome]})
        ranking = sorted(points, key=lambda team: -final_points[team])
        expected_points.update(
            {team: probability * pts for team, pts in final_points.items()}
        )
        p_first[ranking[0]] += probability
        p_last[ranking[-1]] += probability

    *actual, sole_team = sorted(outlook.season_outlook(table, odds).collect())
    assert sole_team == ("Y", "A", 0, 0, 0.0, 1.0, 1.0)
    for row in actual:
        assert row.expected_points == pytest.approx(expected_points[row.team])
        for estimate, exact in [
            (row.p_first, p_first[row.team]),
            (row.p_last, p_last[row.team]),
        ]:
            assert estimate == pytest.approx(exact, abs=0.02 if exact else 0)

    monkeypatch.setattr(outlook, "TEAMS_PER_TASK", 2)
    monkeypatch.setattr(outlook, "MATCHES_PER_ROW", 1)
    assert_same_rows(
        outlook.season_outlook(table, odds), (r.asDict() for r in [*actual, sole_team])
    )


def test_season_outlook(spark, awkward_dir):
    actual = jobs.season_outlook(spark, awkward_dir).toPandas()
    expected = f"""
        SELECT t.league, team, points, count(p_draw) AS matches_left, points + coalesce(
            sum((3 * if(team = home_team, p_home, p_away) + p_draw) / (p_home + p_draw + p_away)), 0
        ) AS expected_points
        FROM ({build_query("league_table")}) t LEFT JOIN ({build_query("match_odds")}) o
        ON o.league = t.league AND team IN (home_team, away_team) AND home_team <> away_team
        GROUP BY t.league, team, points"""
    probability_columns = ["p_first", "p_last"]
    exact_values = actual.drop(columns=probability_columns).to_dict("records")
    assert_same_rows(exact_values, connect_duckdb(awkward_dir).sql(expected))
    assert np.allclose(actual.groupby("league")[probability_columns].sum(), 1)


def brute_force_best_total(candidates: list[tuple]) -> float | None:
    """Return the best squad total over all picks of up to three per team, or None if infeasible."""
    best = {(): 0.0}
    for team in {row[2] for row in candidates}:
        team_players = [row for row in candidates if row[2] == team]
        for positions, total in list(best.items()):
            for selected in (
                combo
                for size in (1, 2, 3)
                for combo in combinations(team_players, size)
            ):
                state = tuple(sorted([*positions, *(row[3] for row in selected)]))
                if Counter(state) <= Counter(squad.POSITION_QUOTAS):
                    best[state] = max(
                        best.get(state, -1), total + sum(row[4] for row in selected)
                    )
    return best.get(tuple(sorted(Counter(squad.POSITION_QUOTAS).elements())))


def test_best_squad_is_optimal(spark, tmp_path):
    rng = random.Random(0)
    cases = {
        "too few teams": (4, 40),
        "just enough": (5, 50),
        "tight": (6, 24),
        "large": (9, 130),
    }
    rows = []
    for league, (teams, players) in cases.items():
        for player_id in range(players):
            team = player_id % teams
            value = rng.randint(0, 12) + 6.0 * (team < 4)
            rows.append(
                (
                    league,
                    str(player_id),
                    f"T{team}",
                    rng.choice("GK D D M M F".split()),
                    value,
                )
            )
    ineligible = [
        ("large", "x", "T0,T1", "F", 99.0),
        ("large", "y", None, "F", 99.0),
        ("large", "z", "T8", "S", 99.0),
    ]
    columns = "league player_id team_title positions xg"
    players = make_df(
        spark, SEASON_PLAYERS, columns, *rows, *rows[:30], *ineligible, games=4, xa=0.0
    )
    write_table(tmp_path, SEASON_PLAYERS, collect_rows(players))

    actual = {
        row.league: row for row in jobs.best_squad(spark, str(tmp_path)).collect()
    }
    assert "too few teams" not in actual and "large" in actual
    for league, (_, count) in cases.items():
        candidates = [row for row in rows if row[0] == league]
        total = brute_force_best_total(candidates)
        assert (league in actual) == (total is not None)
        if total is not None:
            selected = [
                row for row in candidates if row[1] in actual[league].player_ids
            ]
            assert actual[league].player_ids == sorted(row[1] for row in selected)
            assert actual[league].candidates == count
            assert (
                actual[league].total_value
                == sum(row[4] for row in selected) / 4
                == total / 4
            )
            assert Counter(row[3] for row in selected) == squad.POSITION_QUOTAS
            assert max(Counter(row[2] for row in selected).values()) <= 3


def test_match_result_model_beats_class_frequency_baseline(
    spark, larger_sample_dir, warehouse
):
    scored = jobs.match_result_model(spark, larger_sample_dir, warehouse.root).collect()
    matches = collect_rows(
        connect_duckdb(larger_sample_dir).sql(build_query("played_matches"))
    )
    training = Counter(
        m["winner"] for m in matches if m["kickoff_at"].date() < HOLDOUT_START
    )
    assert len(scored) == len(matches) - training.total()

    probabilities = [
        dict(zip("hda", (row.p_home, row.p_draw, row.p_away))) for row in scored
    ]
    assert all(
        min(p.values()) > 0 and sum(p.values()) == pytest.approx(1)
        for p in probabilities
    )
    loss = np.mean([-math.log(p[row.winner]) for p, row in zip(probabilities, scored)])
    baseline = np.mean(
        [-math.log(training[row.winner] / training.total()) for row in scored]
    )
    assert loss < 0.98 * baseline

    metrics = warehouse.table("match_result_model_metrics").read().first()
    assert (metrics.model_loss, metrics.baseline_loss) == pytest.approx(
        (loss, baseline)
    )
    assert LogisticRegressionModel.load(metrics.model_path).numClasses == 3


def test_match_features_do_not_leak_current_or_future_data(played):
    kickoff = sorted(row.kickoff_at for row in played.collect())[60].isoformat()
    kickoff = lit(kickoff).cast("timestamp_ntz")
    perturbed = played.withColumns(
        {
            n: col(n) + (col("kickoff_at") >= kickoff).cast("int")
            for n in ("goals_home", "xgoals_away")
        }
    )
    before, after = (
        results.match_features(df).where(col("kickoff_at") <= kickoff)
        for df in (played, perturbed)
    )
    assert_same_rows(before, after)


@pytest.mark.parametrize(
    "examples", [forecasts.output_examples, forecasts.playing_time_examples]
)
def test_player_features_do_not_leak_current_or_future_data(
    spark, awkward_dir, examples
):
    logs = Season(spark, awkward_dir).logs()
    cutoff = "2025-01-04"
    offset = 50 * (col("match_date") >= cutoff).cast("int")
    perturbed = logs.withColumns(
        {name: col(name) + offset for name in ("xg", "minutes_played")}
    )
    before, after = (
        examples(df).where(col("day") <= cutoff).drop("label")
        for df in (logs, perturbed)
    )
    assert_same_rows(before, after)


def test_forecasts_score_exactly_the_holdout_set(spark, awkward_dir, either_route):
    connection = connect_duckdb(awkward_dir)
    output = jobs.player_output_forecast(spark, awkward_dir).drop("predicted")
    assert_same_rows(output, connection.sql(build_query("held_out_output_examples")))
    playing_time = jobs.playing_time_model(spark, awkward_dir).drop("probability")
    assert_same_rows(
        playing_time, connection.sql(build_query("held_out_playing_time_examples"))
    )


def test_output_forecast_beats_form_baseline(spark, larger_sample_dir, warehouse):
    scored = jobs.player_output_forecast(
        spark, larger_sample_dir, warehouse.root
    ).toPandas()
    loss, baseline = (
        ((scored[c] - scored.actual) ** 2).mean() for c in ("predicted", "baseline")
    )
    assert scored.predicted.min() >= 0 and loss < 0.97 * baseline
    metrics = warehouse.table("player_output_forecast_metrics").read().first()
    assert (metrics.model_loss, metrics.baseline_loss) == pytest.approx(
        (loss, baseline)
    )


def test_playing_time_model_beats_class_frequency_baseline(
    spark, larger_sample_dir, warehouse
):
    scored = jobs.playing_time_model(
        spark, larger_sample_dir, warehouse.root
    ).toPandas()
    loss = ((scored.probability - scored.played_60) ** 2).mean()
    assert scored.probability.between(
        0, 1
    ).all() and loss < 0.95 * scored.played_60.var(ddof=0)
    assert warehouse.table(
        "playing_time_model_metrics"
    ).read().first().model_loss == pytest.approx(loss)


@pytest.mark.parametrize(
    "job",
    [jobs.match_result_model, jobs.player_output_forecast, jobs.playing_time_model],
)
def test_models_score_with_empty_training_set(spark, awkward_dir, job):
    scored = job(spark, awkward_dir, holdout_start=date(1900, 1, 1)).toPandas()
    assert len(scored) and np.isfinite(scored.select_dtypes("float")).all(axis=None)


def standardised_profiles(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    rows = connect_duckdb(data_dir).sql(build_query("player_profiles")).fetchall()
    rates = np.array([row[2:] for row in rows])
    return [row[:2] for row in rows], (rates - rates.mean(axis=0)) / rates.std(axis=0)


def test_similar_players(spark, awkward_dir):
    players, vectors = standardised_profiles(awkward_dir)
    actual = jobs.similar_players(spark, awkward_dir).collect()
    assert len(actual) == 5 * len(players)
    for row in actual:
        distances = np.linalg.norm(vectors - vectors[players.index(row[:2])], axis=1)
        nearest = sorted(
            d for d, (_, player) in zip(distances, players) if player != row.player_id
        )
        assert row.other_player_id != row.player_id
        assert row.distance == pytest.approx(distances[players.index(row[3:5])])
        assert row.distance == pytest.approx(nearest[row.place - 1])


def test_style_clusters_are_compact_and_reusable_for_inference(
    spark, larger_sample_dir, warehouse
):
    players, vectors = standardised_profiles(larger_sample_dir)
    assignments = jobs.player_style_clusters(spark, larger_sample_dir, warehouse.root)
    style_by_player = {row[:2]: row.style_id for row in assignments.collect()}
    labels = np.array([style_by_player[player] for player in players])
    centroids = np.array(
        [vectors[labels == style_id].mean(axis=0) for style_id in range(6)]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(labels)), labels].sum() <= 0.27 * (vectors**2).sum()
    )

    in_league = col("league") == players[0][0]
    profiles = styles.build_profiles(
        Season(spark, larger_sample_dir).season_players().where(in_league)
    )
    assert_same_rows(
        styles.assign_styles(profiles, warehouse), assignments.where(in_league)
    )
