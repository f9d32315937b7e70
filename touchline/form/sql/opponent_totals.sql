-- uses: opponent_ratings
SELECT league, team, list(opponent ORDER BY fixture_no) AS opponents,
    if(count(opponent_defending_rating) = count(*), sum(opponent_defending_rating), NULL)
        AS overall_opponent_defending_rating,
    if(count(opponent_attacking_rating) = count(*), sum(opponent_attacking_rating), NULL)
        AS overall_opponent_attacking_rating,
    coalesce(list(DISTINCT opponent ORDER BY opponent NULLS FIRST) FILTER (NOT opponent_known), [])
        AS unknown_names
FROM opponent_ratings
GROUP BY league, team
