WITH w AS (SELECT store, date, MAX(isholiday) AS sales_flag FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date),
f AS (SELECT store, date, MAX(isholiday) AS features_flag FROM clean_features
      WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)
SELECT w.store, w.date, w.sales_flag, f.features_flag
FROM w JOIN f ON w.store = f.store AND w.date = f.date WHERE w.sales_flag <> f.features_flag
