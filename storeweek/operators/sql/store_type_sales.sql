WITH w AS (SELECT store, date, SUM(weekly_sales) AS total_sales FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)
SELECT t.type, COUNT(DISTINCT w.store) AS n_stores, SUM(w.total_sales) AS total_sales,
       CAST(SUM(w.total_sales) AS DOUBLE) / NULLIF(COUNT(w.total_sales), 0) AS avg_store_week
FROM w JOIN clean_stores t ON w.store = t.store
GROUP BY t.type
