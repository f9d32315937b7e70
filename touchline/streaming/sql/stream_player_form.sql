-- uses: match_log
SELECT player_id, count(*) AS matches,
    if(count(minutes_played) = count(*), sum(minutes_played), NULL) AS total_minutes_played,
    if(count(xg) = count(*), sum(xg), NULL) AS xg,
    if(count(xa) = count(*), sum(xa), NULL) AS xa,
    if(count(goals) = count(*), sum(goals), NULL) AS goals,
    if(count(assists) = count(*), sum(assists), NULL) AS assists,
    if(count(xg + xa) = count(*), sum(xg + xa), NULL) AS xtotal,
    min(match_date)::DATE AS oldest_match, max(match_date)::DATE AS latest_match
FROM (
    FROM match_log
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_date DESC, match_seq) <= 6
)
GROUP BY player_id
