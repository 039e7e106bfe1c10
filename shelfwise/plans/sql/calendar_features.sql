-- uses: dated_panel
SELECT store, upc, week, timestamp, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(quarter(timestamp) AS INTEGER) AS quarter, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(timestamp) AS INTEGER) AS week_of_year
FROM dated_panel
