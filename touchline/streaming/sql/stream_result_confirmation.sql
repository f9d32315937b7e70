WITH results AS (
    SELECT DISTINCT * FROM fixture_updates WHERE is_result
)
SELECT h.update_id, h.league, h.team, h.fixture_seq, count(a.update_id) AS mirrors,
    CASE WHEN bool_or(a.goals_home = h.goals_home AND a.goals_away = h.goals_away) THEN 'confirmed'
        WHEN mirrors = 0 THEN 'unconfirmed' ELSE 'disputed' END AS verdict
FROM results h
LEFT JOIN results a ON a.side = 'a' AND a.league = h.league AND a.kickoff = h.kickoff
    AND a.home_team = h.home_team AND a.away_team = h.away_team
    AND a.updated_at BETWEEN h.updated_at - INTERVAL 1 HOUR AND h.updated_at + INTERVAL 1 HOUR
WHERE h.side = 'h'
GROUP BY h.update_id, h.league, h.team, h.fixture_seq
