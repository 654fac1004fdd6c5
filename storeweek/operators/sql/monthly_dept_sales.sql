SELECT dept, CAST(month(date) AS INTEGER) AS month, SUM(weekly_sales) AS total_sales
FROM clean_sales GROUP BY dept, month(date) ORDER BY dept NULLS FIRST, month NULLS FIRST
