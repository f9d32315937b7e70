-- uses: team_history, last_team_matches
SELECT league, team, list(outcome ORDER BY match_seq) AS outcomes
FROM team_history SEMI JOIN last_team_matches USING (league, team, match_seq)
GROUP BY league, team
