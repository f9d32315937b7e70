-- uses: match_log, season_totals
SELECT league, if(team_title = h_team, a_team, h_team) AS team,
    if(positions IS NULL, 'unknown', split_part(positions, ' ', 1)) AS player_role,
    count(*) AS appearances,
    coalesce(sum(m.xg), 0) AS xg_conceded, coalesce(sum(m.xa), 0) AS xa_conceded,
    coalesce(sum(m.shots), 0) AS shots_conceded, coalesce(sum(m.goals), 0) AS goals_conceded,
    xg_conceded / nullif(sum(xg_conceded) OVER (PARTITION BY league, team), 0) AS xg_share
FROM match_log m JOIN season_totals USING (league, player_id)
WHERE match_date >= '2024-06-01' AND h_team <> a_team AND team_title IN (h_team, a_team)
GROUP BY league, team, player_role
