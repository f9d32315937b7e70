-- A player on several of a league's rosters has, at each team, the matches that name it.
-- uses: log_then
SELECT league, player_id, player_name, team
FROM log_then JOIN (
    SELECT *, count(*) OVER (PARTITION BY league, player_id) AS rosters
    FROM (SELECT DISTINCT league, team, player_id, player_name FROM team_rosters)
) USING (league, player_id)
WHERE match_date >= '2024-06-01' AND (rosters = 1 OR team IN (h_team, a_team))
GROUP BY ALL
HAVING round(coalesce(sum(xg), 0) + coalesce(sum(xa), 0), 9) > 4
