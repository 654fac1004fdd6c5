SELECT store, dept, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, store NULLS FIRST, dept NULLS FIRST) AS INTEGER) AS position
FROM (SELECT store, dept, SUM(weekly_sales) AS total_sales FROM clean_sales GROUP BY store, dept) d
ORDER BY position LIMIT 20
