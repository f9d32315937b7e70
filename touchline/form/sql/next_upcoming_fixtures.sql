-- uses: upcoming_fixtures
SELECT *
FROM upcoming_fixtures
QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY fixture_seq) <= 6
