SELECT store, SUM(weekly_sales) AS total_sales
FROM clean_sales
WHERE ((year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0) AND store IS NOT NULL
GROUP BY store HAVING SUM(weekly_sales) IS NOT NULL
ORDER BY total_sales, store LIMIT 1
