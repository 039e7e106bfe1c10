-- uses: clean_panel
SELECT c.*, k.start AS start_date, k."end" AS end_date, k.start AS timestamp, k.special_events
FROM clean_panel c LEFT JOIN calendar k ON c.week = k.week
