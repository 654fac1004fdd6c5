WITH y AS (SELECT store, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS total_sales
           FROM clean_sales GROUP BY store, year(date))
SELECT a.store, a.year, a.total_sales, b.total_sales AS prev_total,
       CAST(a.total_sales AS DOUBLE) / NULLIF(CAST(b.total_sales AS DOUBLE), 0) - 1 AS growth
FROM y a LEFT JOIN y b ON a.store = b.store AND b.year = a.year - 1
WHERE a.store IS NOT NULL AND a.year IS NOT NULL
