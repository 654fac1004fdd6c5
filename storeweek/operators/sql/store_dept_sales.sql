SELECT store, dept, SUM(weekly_sales) AS total_sales
FROM clean_sales GROUP BY store, dept ORDER BY total_sales DESC NULLS LAST, store NULLS FIRST, dept NULLS FIRST
