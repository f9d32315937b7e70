-- uses: team_history
WITH runs AS (
    SELECT league, team,
        string_agg(if(scored > missed, 'x', ' '), '' ORDER BY match_seq).split(' ') AS wins,
        string_agg(if(scored >= missed, 'x', ' '), '' ORDER BY match_seq).split(' ') AS unbeaten,
        string_agg(if(missed = 0, 'x', ' '), '' ORDER BY match_seq).split(' ') AS clean_sheets
    FROM team_history
    GROUP BY league, team
)
SELECT league, team,
    length(list_max(wins)) AS longest_wins,
    length(list_max(unbeaten)) AS longest_unbeaten,
    length(list_max(clean_sheets)) AS longest_clean_sheets,
    length(wins[-1]) AS current_wins,
    length(unbeaten[-1]) AS current_unbeaten,
    length(clean_sheets[-1]) AS current_clean_sheets
FROM runs
