WITH w AS (SELECT store, date, SUM(weekly_sales) AS total_sales FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date),
c AS (SELECT store, date, MAX(cpi) AS cpi FROM clean_features WHERE cpi IS NOT NULL AND cpi <> 0 GROUP BY store, date)
SELECT w.store, w.date, w.total_sales, c.cpi, CAST(w.total_sales AS DOUBLE) * 100 / c.cpi AS real_sales
FROM w LEFT JOIN c ON w.store = c.store AND w.date = c.date
