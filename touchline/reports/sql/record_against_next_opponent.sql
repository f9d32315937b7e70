-- uses: season_totals, next_fixtures, match_log
SELECT p.league, p.player_id, n.team, n.opponent, count(m.player_id) AS meetings,
    coalesce(sum(m.minutes_played), 0) AS minutes_played,
    coalesce(sum(m.xg), 0) AS xg, coalesce(sum(m.xa), 0) AS xa,
    coalesce(sum(m.goals), 0) AS goals, coalesce(sum(m.assists), 0) AS assists,
    max(m.match_date)::DATE AS last_meeting
FROM season_totals p
JOIN next_fixtures n ON n.league = p.league AND n.team = p.team_title AND n.fixture_no = 1
LEFT JOIN match_log m ON m.league = p.league AND m.player_id = p.player_id
    AND (h_team = n.team AND a_team = n.opponent OR a_team = n.team AND h_team = n.opponent)
WHERE n.opponent IS NOT NULL
GROUP BY p.league, p.player_id, n.team, n.opponent
