-- uses: team_history
SELECT league, team, match_seq, h_a, xg, xga, xpts
FROM team_history
QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY match_seq DESC) <= 6
