SELECT store, dept, COUNT(*) AS n,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       COALESCE(regr_intercept(y, x) + regr_slope(y, x) * 9.0, AVG(y)) AS forecast
FROM (SELECT s.store, s.dept, CAST(s.weekly_sales AS DOUBLE) AS y, f.unemployment AS x
      FROM clean_sales s JOIN clean_features f ON s.store = f.store AND s.date = f.date
      WHERE f.unemployment > 8.0 AND s.weekly_sales IS NOT NULL
        AND s.store IS NOT NULL AND s.dept IS NOT NULL) AS p
GROUP BY store, dept
