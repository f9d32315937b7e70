WITH versions AS (
    SELECT DISTINCT *,
        [kickoff, is_result::VARCHAR, goals_home, goals_away, xgoals_home, xgoals_away] AS state
    FROM (FROM team_match_data UNION ALL BY NAME FROM fixture_updates)
), changes AS (
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY league, team, fixture_seq ORDER BY updated_at, update_id NULLS LAST
    )
)
SELECT league, team, fixture_seq, (row_number() OVER history)::INT AS version_no,
    kickoff, is_result, goals_home, goals_away, xgoals_home, xgoals_away,
    updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY league, team, fixture_seq ORDER BY updated_at, update_id NULLS LAST)
