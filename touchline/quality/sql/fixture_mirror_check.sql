-- uses: fixture_list
WITH grouped AS (
    SELECT league, kickoff, home_team, away_team, count(*) AS listings,
        list_sort(list(team)) IS NOT DISTINCT FROM list_sort([home_team, away_team]) AS paired,
        count(DISTINCT (is_result, goals_home, goals_away, xgoals_home, xgoals_away)) AS accounts
    FROM fixture_list
    GROUP BY league, kickoff, home_team, away_team
)
SELECT league, kickoff, home_team, away_team, listings,
    CASE WHEN listings = 1 THEN 'one_sided' WHEN paired THEN 'conflict' ELSE 'ambiguous' END
        AS problem
FROM grouped
WHERE NOT (paired AND accounts = 1)
