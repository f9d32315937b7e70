-- uses: unplayed_fixtures
SELECT *,
    row_number() OVER (PARTITION BY league, team ORDER BY kickoff NULLS LAST, fixture_seq)::INT
        AS fixture_no
FROM unplayed_fixtures
QUALIFY fixture_no <= 6
