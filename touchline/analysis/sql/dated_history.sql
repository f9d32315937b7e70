-- Each match of the histories with the day by which it was known.
-- uses: dated_fixtures
WITH played AS (
    SELECT DISTINCT * FROM team_past_matches
), results AS (
    SELECT league, team, fixture_seq, day, side AS h_a,
        try_cast(if(side = 'a', goals_away, goals_home) AS BIGINT) AS scored,
        try_cast(if(side = 'a', goals_home, goals_away) AS BIGINT) AS missed,
        try_cast(if(side = 'a', xgoals_away, xgoals_home) AS DOUBLE) AS xg,
        try_cast(if(side = 'a', xgoals_home, xgoals_away) AS DOUBLE) AS xga
    FROM dated_fixtures
    WHERE is_result
), by_figures AS (
    SELECT league, team, unnest(matches) AS match_seq, unnest(fixtures, recursive := true)
    FROM (
        SELECT league, team, h_a, scored, missed, xg, xga, list_sort(list(match_seq)) AS matches
        FROM played GROUP BY ALL
    ) NATURAL JOIN (
        SELECT league, team, h_a, scored, missed, xg, xga,
            list_sort(list({day: day, fixture_seq: fixture_seq})) AS fixtures
        FROM results GROUP BY ALL HAVING count(day) = count(*)
    )
    WHERE len(matches) = len(fixtures)
), by_score AS (
    SELECT league, team, unnest(matches) AS match_seq, unnest(days) AS day
    FROM (
        SELECT league, team, h_a, scored, missed, list_sort(list(match_seq)) AS matches
        FROM played ANTI JOIN by_figures USING (league, team, match_seq) GROUP BY ALL
    ) NATURAL JOIN (
        SELECT league, team, h_a, scored, missed, list_sort(list(day)) AS days
        FROM results ANTI JOIN by_figures USING (league, team, fixture_seq)
        GROUP BY ALL HAVING count(day) = count(*)
    )
    WHERE len(matches) = len(days)
)
SELECT played.*, first_value(day IGNORE NULLS) OVER (
    PARTITION BY league, team ORDER BY match_seq ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING
) AS known
FROM played
LEFT JOIN (FROM by_figures UNION ALL BY NAME FROM by_score) USING (league, team, match_seq)
