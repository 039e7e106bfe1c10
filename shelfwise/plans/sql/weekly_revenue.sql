-- uses: clean_panel
SELECT week, coalesce(sum(revenue), 0.0) AS revenue FROM clean_panel GROUP BY week
