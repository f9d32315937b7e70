-- uses: match_opponent
SELECT league, player_id, player_name, team, number_of_matches,
    if(count(minutes_played) = count(*), sum(minutes_played), NULL) AS total_minutes_played,
    avg(minutes_played) AS avg_minutes_played,
    if(count(xg) = count(*), sum(xg), NULL) AS xg,
    if(count(xa) = count(*), sum(xa), NULL) AS xa,
    if(count(key_passes) = count(*), sum(key_passes), NULL) AS key_passes,
    if(count(shots) = count(*), sum(shots), NULL) AS shots,
    if(count(goals) = count(*), sum(goals), NULL) AS goals,
    if(count(assists) = count(*), sum(assists), NULL) AS assists,
    list(team_played_against ORDER BY match_seq) AS team_played_against,
    list(match_date ORDER BY match_date DESC) AS date_played,
    min(match_date) AS oldest_match,
    max(match_date)::TIMESTAMP AS latest_match
FROM match_opponent
WHERE player_name IS NOT NULL AND team IS NOT NULL
GROUP BY league, player_id, player_name, team, number_of_matches
