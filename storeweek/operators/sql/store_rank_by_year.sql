WITH y AS (SELECT store, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS total_sales
           FROM clean_sales GROUP BY store, year(date))
SELECT year, store, total_sales,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_sales DESC) AS INTEGER) AS sales_rank,
       COUNT(*) OVER (PARTITION BY year) AS n_stores
FROM y WHERE store IS NOT NULL AND year IS NOT NULL AND total_sales IS NOT NULL
