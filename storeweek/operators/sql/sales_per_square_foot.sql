WITH y AS (SELECT store, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS total_sales
           FROM clean_sales GROUP BY store, year(date))
SELECT y.store, y.year, t.type, t.size, y.total_sales,
       CAST(y.total_sales AS DOUBLE) / NULLIF(t.size, 0) AS per_sqft
FROM y JOIN clean_stores t ON y.store = t.store
WHERE y.store IS NOT NULL AND y.year IS NOT NULL
