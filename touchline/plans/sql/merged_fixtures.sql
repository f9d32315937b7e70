-- The stored fixtures with the feed applied, and what became of each.
WITH stored AS (
    SELECT DISTINCT * FROM team_match_data
), taken AS (
    SELECT u.* EXCLUDE (received_at), if(s.team IS NULL, 'inserted', 'updated') AS merge_action
    FROM (
        FROM fixture_updates
        QUALIFY row_number() OVER (
            PARTITION BY league, team, fixture_seq ORDER BY updated_at DESC, update_id DESC
        ) = 1
    ) u
    LEFT JOIN stored s ON s.league = u.league AND s.team = u.team AND s.fixture_seq = u.fixture_seq
    WHERE s.team IS NULL OR u.updated_at > s.updated_at
)
SELECT * FROM taken
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN taken USING (league, team, fixture_seq)
