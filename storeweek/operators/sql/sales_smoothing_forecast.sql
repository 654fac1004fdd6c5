WITH RECURSIVE w AS (
    SELECT store, date, CAST(SUM(weekly_sales) AS DOUBLE) AS x FROM clean_sales
    WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date HAVING SUM(weekly_sales) IS NOT NULL),
o AS (SELECT store, date, x, row_number() OVER (PARTITION BY store ORDER BY date) AS i FROM w),
s AS (SELECT store, i, date, x AS level FROM o WHERE i = 1
      UNION ALL
      SELECT o.store, o.i, o.date, 0.3 * o.x + 0.7 * s.level FROM s JOIN o ON o.store = s.store AND o.i = s.i + 1)
SELECT s.store, c.n AS n_weeks, s.date AS last_date, s.date + 7 AS forecast_date, s.level AS forecast
FROM s JOIN (SELECT store, COUNT(*) AS n FROM o GROUP BY store) c ON s.store = c.store AND s.i = c.n
