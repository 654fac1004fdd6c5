SELECT store, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS total_sales
FROM clean_sales GROUP BY store, year(date)
ORDER BY year NULLS FIRST, total_sales DESC NULLS LAST, store NULLS FIRST
