WITH s AS (SELECT * FROM clean_sales), f AS (SELECT * FROM clean_features), t AS (SELECT * FROM clean_stores),
fk AS (SELECT DISTINCT store, date FROM f WHERE store IS NOT NULL AND date IS NOT NULL)
SELECT 'sales' AS table_name, 'rows' AS check_name, COUNT(*) AS n_rows FROM s
UNION ALL SELECT 'sales', 'null_store', COUNT(*) FILTER (WHERE store IS NULL) FROM s
UNION ALL SELECT 'sales', 'null_dept', COUNT(*) FILTER (WHERE dept IS NULL) FROM s
UNION ALL SELECT 'sales', 'null_date', COUNT(*) FILTER (WHERE date IS NULL) FROM s
UNION ALL SELECT 'sales', 'null_weekly_sales', COUNT(*) FILTER (WHERE weekly_sales IS NULL) FROM s
UNION ALL SELECT 'sales', 'duplicate_key', COALESCE(SUM(n), 0) FROM
    (SELECT COUNT(*) AS n FROM s WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
     GROUP BY store, dept, date HAVING COUNT(*) >= 2) d
UNION ALL SELECT 'sales', 'orphan_store', COUNT(*) FROM s WHERE store IS NOT NULL AND store NOT IN (SELECT store FROM t)
UNION ALL SELECT 'sales', 'negative_sales', COUNT(*) FILTER (WHERE weekly_sales < 0) FROM s
UNION ALL SELECT 'sales', 'no_features', COUNT(*) FROM s
    WHERE store IS NOT NULL AND date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fk WHERE fk.store = s.store AND fk.date = s.date)
UNION ALL SELECT 'features', 'rows', COUNT(*) FROM f
UNION ALL SELECT 'features', 'null_date', COUNT(*) FILTER (WHERE date IS NULL) FROM f
UNION ALL SELECT 'features', 'null_fuel_price', COUNT(*) FILTER (WHERE fuel_price IS NULL) FROM f
UNION ALL SELECT 'features', 'null_or_zero_cpi', COUNT(*) FILTER (WHERE cpi IS NULL OR cpi = 0) FROM f
UNION ALL SELECT 'features', 'null_unemployment', COUNT(*) FILTER (WHERE unemployment IS NULL) FROM f
UNION ALL SELECT 'features', 'duplicate_key', COALESCE(SUM(n), 0) FROM
    (SELECT COUNT(*) AS n FROM f WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date HAVING COUNT(*) >= 2) d
UNION ALL SELECT 'features', 'orphan_store', COUNT(*) FROM f WHERE store IS NOT NULL AND store NOT IN (SELECT store FROM t)
UNION ALL SELECT 'features', 'negative_markdown', COUNT(*) FILTER (WHERE COALESCE(markdown1, 0) + COALESCE(markdown2, 0)
    + COALESCE(markdown3, 0) + COALESCE(markdown4, 0) + COALESCE(markdown5, 0) < 0) FROM f
UNION ALL SELECT 'stores', 'rows', COUNT(*) FROM t
UNION ALL SELECT 'stores', 'raw_rows', COUNT(*) FROM store_master
UNION ALL SELECT 'stores', 'null_type', COUNT(*) FILTER (WHERE type IS NULL) FROM t
