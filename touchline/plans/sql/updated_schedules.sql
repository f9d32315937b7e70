-- uses: schedule_strength
-- with: merged_fixtures for fixture_list
SELECT * FROM schedule_strength
