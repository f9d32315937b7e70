-- uses: team_history
SELECT DISTINCT league, team FROM team_history
