-- uses: schedule_strength, updated_schedules
SELECT n.*, n.opponents IS DISTINCT FROM o.opponents AS changed
FROM updated_schedules n LEFT JOIN schedule_strength o USING (league, team)
