WITH w AS (SELECT store, date, CAST(SUM(weekly_sales) AS DOUBLE) AS y FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date HAVING SUM(weekly_sales) IS NOT NULL),
fp AS (SELECT store, date, AVG(fuel_price) AS x FROM clean_features
       WHERE store IS NOT NULL AND date IS NOT NULL AND fuel_price IS NOT NULL GROUP BY store, date),
g AS (SELECT w.store, COUNT(*) AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy
      FROM w JOIN fp ON w.store = fp.store AND w.date = fp.date GROUP BY w.store)
SELECT store, n AS n_weeks, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS correlation FROM g
