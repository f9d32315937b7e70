-- uses: player_shortlist, roster_shortlist
SELECT 'season' AS origin, league, player_id, player_name, team, games FROM player_shortlist
UNION ALL BY NAME
SELECT 'roster' AS origin, league, player_id, player_name, team, xtotal FROM roster_shortlist
