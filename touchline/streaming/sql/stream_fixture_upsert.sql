-- uses: merged_fixtures
SELECT league, * EXCLUDE (league, update_id, merge_action), update_id FROM merged_fixtures
