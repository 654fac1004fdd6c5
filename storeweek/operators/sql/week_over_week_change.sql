WITH w AS (SELECT store, date, SUM(weekly_sales) AS total_sales FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)
SELECT a.store, a.date, a.total_sales, b.total_sales AS prev_total, a.total_sales - b.total_sales AS delta
FROM w a LEFT JOIN w b ON a.store = b.store AND b.date = a.date - 7
