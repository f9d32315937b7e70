-- uses: team_form
SELECT *, if(xg > usual_xg, 'above', 'below') AS direction
FROM (
    SELECT DISTINCT update_id, league, team, fixture_seq,
        try_cast(regexp_extract(
            if(side = 'h', xgoals_home, xgoals_away),
            '^ *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE) AS xg,
        if(side = 'h', avg_home_att, avg_away_att) AS usual_xg
    FROM fixture_updates JOIN team_form USING (league, team)
    WHERE is_result AND side IN ('h', 'a')
)
WHERE isfinite(xg) AND abs(round(xg - usual_xg, 9)) > 1
