-- uses: fixture_list
WITH typed AS (
    SELECT league, team, fixture_seq,
        try_cast(regexp_extract(COLUMNS('^goals_'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
        nullif(nullif(try_cast(
            regexp_extract(COLUMNS('^xgoals_'), '^ *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?) *$', 1)
            AS DOUBLE
        ), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM fixture_list
)
SELECT t.*, list_filter([
    if(f.goals_home IS NOT NULL AND t.goals_home IS NULL, 'goals_home', NULL),
    if(f.goals_away IS NOT NULL AND t.goals_away IS NULL, 'goals_away', NULL),
    if(f.xgoals_home IS NOT NULL AND t.xgoals_home IS NULL, 'xgoals_home', NULL),
    if(f.xgoals_away IS NOT NULL AND t.xgoals_away IS NULL, 'xgoals_away', NULL)
], lambda name: name IS NOT NULL) AS bad_fields
FROM typed t JOIN fixture_list f USING (league, team, fixture_seq)
