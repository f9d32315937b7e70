-- uses: match_timestamps
WITH all_rows AS (
    SELECT 'player_matches' AS table_name, league, player_id AS entity, match_seq AS seq,
        xg IS NULL OR xa IS NULL AS incomplete
    FROM player_matches
    UNION ALL
    SELECT 'team_past_matches', league, team, match_seq,
        xg IS NULL OR xga IS NULL OR h_a IS NULL OR h_a NOT IN ('h', 'a')
    FROM team_past_matches
    UNION ALL
    SELECT 'team_match_data', league, team, fixture_seq, is_result IS NULL OR kickoff_at IS NULL
    FROM team_match_data JOIN match_timestamps USING (league, team, fixture_seq)
), per_entity AS (
    SELECT table_name, league, count(*) AS n, count(DISTINCT seq) AS once, max(seq) AS greatest_seq,
        count(DISTINCT seq) FILTER (incomplete) AS incomplete
    FROM all_rows
    GROUP BY table_name, league, entity
)
SELECT table_name, league, sum(n)::BIGINT AS row_count, sum(n - once)::BIGINT AS repeated_rows,
    count(*) AS entities, sum(incomplete)::BIGINT AS incomplete_rows,
    if(table_name = 'player_matches', NULL, sum(greatest_seq - once + 1)::BIGINT)
        AS missing_positions
FROM per_entity
GROUP BY table_name, league
