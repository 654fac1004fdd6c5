WITH d AS (SELECT s.store, t.type, s.total_sales
           FROM (SELECT store, dept, SUM(weekly_sales) AS total_sales FROM clean_sales GROUP BY store, dept) s
           JOIN clean_stores t ON s.store = t.store
           WHERE s.store IS NOT NULL)
SELECT 'store' AS level, type, store, CAST(SUM(total_sales) AS DECIMAL(38, 2)) AS total_sales FROM d GROUP BY type, store
UNION ALL
SELECT 'type', type, NULL, CAST(SUM(total_sales) AS DECIMAL(38, 2)) FROM d GROUP BY type
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(total_sales) AS DECIMAL(38, 2)) FROM d
