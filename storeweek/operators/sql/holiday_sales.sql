SELECT store, CAST(SUM(weekly_sales) AS DOUBLE) / COUNT(weekly_sales) AS avg_sales
FROM clean_sales WHERE isholiday = 1
GROUP BY store ORDER BY avg_sales DESC, store
