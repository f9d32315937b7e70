-- uses: fixture_list, weighted_team_form
WITH rated AS (
    SELECT f.league, f.team AS home_team, fixture_seq, away_team,
        (h.avg_home_att + a.avg_away_def) / 2 AS home_rate,
        (a.avg_away_att + h.avg_home_def) / 2 AS away_rate,
        unnest(range(16))::INT AS home_goals
    FROM fixture_list f
    JOIN weighted_team_form h ON h.league = f.league AND h.team = f.team
    JOIN weighted_team_form a ON a.league = f.league AND a.team = f.away_team
    WHERE side = 'h' AND is_result = false AND home_rate > 0 AND away_rate > 0
), scores AS (
    SELECT *, exp(-home_rate - away_rate) * pow(home_rate, home_goals) * pow(away_rate, away_goals)
        / factorial(home_goals) / factorial(away_goals) AS chance
    FROM (SELECT *, unnest(range(16))::INT AS away_goals FROM rated)
)
SELECT league, home_team, fixture_seq, away_team, home_rate, away_rate,
    sum(chance) FILTER (home_goals > away_goals) AS p_home,
    sum(chance) FILTER (home_goals = away_goals) AS p_draw,
    sum(chance) FILTER (home_goals < away_goals) AS p_away,
    exp(-away_rate) AS home_clean_sheet, exp(-home_rate) AS away_clean_sheet
FROM scores
GROUP BY league, home_team, fixture_seq, away_team, home_rate, away_rate
