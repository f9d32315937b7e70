-- uses: union_shortlists
SELECT league,
    count(DISTINCT player_id) FILTER (origin = 'season') AS season_shortlist,
    count(DISTINCT player_id) FILTER (origin = 'roster') AS roster_shortlist,
    season_shortlist + roster_shortlist - count(DISTINCT player_id) AS on_both,
    3 * count(DISTINCT player_id) AS crawl_seconds
FROM (SELECT league FROM season_players UNION SELECT league FROM team_rosters)
LEFT JOIN union_shortlists USING (league)
GROUP BY league
