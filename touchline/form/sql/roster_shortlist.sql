-- uses: cast_roster_metrics
SELECT DISTINCT league, team, player_id, r.player_name, t.xg, t.xa, t.xtotal, r.goals, r.assists
FROM team_rosters r JOIN cast_roster_metrics t USING (league, team, player_id)
WHERE t.xtotal > 4
