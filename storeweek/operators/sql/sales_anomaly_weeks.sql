WITH w AS (SELECT store, date, SUM(weekly_sales) AS total_sales FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date HAVING SUM(weekly_sales) IS NOT NULL),
st AS (SELECT store, COUNT(*) AS n, AVG(CAST(total_sales AS DOUBLE)) AS m, stddev_samp(CAST(total_sales AS DOUBLE)) AS sd
       FROM w GROUP BY store)
SELECT w.store, w.date, w.total_sales, (CAST(w.total_sales AS DOUBLE) - st.m) / st.sd AS z
FROM w JOIN st ON w.store = st.store
WHERE st.n >= 8 AND st.sd > 0 AND abs((CAST(w.total_sales AS DOUBLE) - st.m) / st.sd) > 3
