WITH texts AS (
    SELECT DISTINCT * FROM team_rosters
), typed AS (
    SELECT league, team, player_id,
        try_cast(regexp_extract(
            COLUMNS(['games', 'minutes_played', 'goals', 'assists']), '^ *([+-]?[0-9]+) *$', 1
        ) AS BIGINT),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(['xg', 'xa']), '^ *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM texts
)
SELECT n.*, n.xg + n.xa AS xtotal,
    list_concat(
        if(t.games IS NOT NULL AND n.games IS NULL, ['games'], []),
        if(t.minutes_played IS NOT NULL AND n.minutes_played IS NULL, ['minutes_played'], []),
        if(t.goals IS NOT NULL AND n.goals IS NULL, ['goals'], []),
        if(t.assists IS NOT NULL AND n.assists IS NULL, ['assists'], []),
        if(t.xg IS NOT NULL AND n.xg IS NULL, ['xg'], []),
        if(t.xa IS NOT NULL AND n.xa IS NULL, ['xa'], [])
    ) AS bad_fields
FROM typed n JOIN texts t USING (league, team, player_id)
