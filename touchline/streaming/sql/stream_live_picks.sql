-- uses: fixture_picks
-- with: merged_fixtures for fixture_list
SELECT * FROM fixture_picks
