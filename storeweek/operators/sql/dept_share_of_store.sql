WITH d AS (SELECT store, dept, SUM(weekly_sales) AS total_sales FROM clean_sales
           WHERE store IS NOT NULL AND dept IS NOT NULL GROUP BY store, dept)
SELECT store, dept, total_sales, SUM(total_sales) OVER (PARTITION BY store) AS store_total,
       CAST(total_sales AS DOUBLE) / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY store) AS DOUBLE), 0) AS share
FROM d
