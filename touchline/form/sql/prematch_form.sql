-- uses: played_matches, match_sides
WITH earlier AS (
    SELECT k.league, k.team, k.kickoff_at, e.xg_for, e.xg_against
    FROM (SELECT DISTINCT league, team, kickoff_at FROM match_sides) k
    LEFT JOIN match_sides e
        ON e.league = k.league AND e.team = k.team AND e.kickoff_at < k.kickoff_at
    QUALIFY row_number() OVER (
        PARTITION BY k.league, k.team, k.kickoff_at
        ORDER BY e.kickoff_at DESC, e.fixture_seq DESC, e.home_team DESC
    ) <= 6
), standing AS (
    SELECT league, team, kickoff_at,
        count(xg_for) AS matches, avg(xg_for) AS xg_for, avg(xg_against) AS xg_against
    FROM earlier
    GROUP BY league, team, kickoff_at
)
SELECT m.league, home_team, fixture_seq, away_team, m.kickoff_at, winner,
    h.matches AS home_matches, h.xg_for AS home_xg_for, h.xg_against AS home_xg_against,
    a.matches AS away_matches, a.xg_for AS away_xg_for, a.xg_against AS away_xg_against
FROM played_matches m
JOIN standing h ON h.league = m.league AND h.team = m.home_team AND h.kickoff_at = m.kickoff_at
JOIN standing a ON a.league = m.league AND a.team = m.away_team AND a.kickoff_at = m.kickoff_at
