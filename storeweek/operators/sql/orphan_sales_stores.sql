SELECT store, COUNT(*) AS n_rows, MIN(date) AS first_date, MAX(date) AS last_date, SUM(weekly_sales) AS total_sales
FROM clean_sales WHERE store IS NOT NULL AND store NOT IN (SELECT store FROM clean_stores)
GROUP BY store
