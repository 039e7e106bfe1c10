-- uses: clean_panel
SELECT * FROM (
    SELECT units_sold, CAST(count(*) AS BIGINT) AS n FROM clean_panel WHERE units_sold IS NOT NULL
    GROUP BY units_sold ORDER BY n DESC, units_sold LIMIT 20
) ORDER BY units_sold
