WITH s AS (SELECT date, COUNT(*) AS n, SUM(flag) AS h
           FROM (SELECT date, store, MAX(isholiday) AS flag FROM clean_sales
                 WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY date, store) x GROUP BY date),
f AS (SELECT date, COUNT(*) AS n, SUM(flag) AS h
      FROM (SELECT date, store, MAX(isholiday) AS flag FROM clean_features
            WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY date, store) x GROUP BY date)
SELECT COALESCE(s.date, f.date) AS date, COALESCE(s.n, 0) AS sales_stores, COALESCE(f.n, 0) AS feature_stores,
       CAST(s.h AS DOUBLE) / NULLIF(s.n, 0) AS sales_holiday_share, CAST(f.h AS DOUBLE) / NULLIF(f.n, 0) AS features_holiday_share
FROM s FULL JOIN f ON s.date = f.date
