-- The matches that each team was known to have played by the Monday.
-- uses: dated_history, replayed_monday
SELECT * EXCLUDE (known) FROM dated_history WHERE known < (FROM replayed_monday)
