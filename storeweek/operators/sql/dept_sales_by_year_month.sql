SELECT dept, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, SUM(weekly_sales) AS total_sales
FROM clean_sales GROUP BY dept, year(date), month(date)
ORDER BY dept NULLS FIRST, year NULLS FIRST, month NULLS FIRST
