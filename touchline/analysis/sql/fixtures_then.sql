-- The fixtures that were still to be played on the Monday.
-- uses: dated_fixtures, replayed_monday
SELECT * REPLACE (false AS is_result)
FROM dated_fixtures
WHERE is_result = false OR day >= (FROM replayed_monday)
