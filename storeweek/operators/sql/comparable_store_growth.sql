WITH totals AS (SELECT store, date, SUM(weekly_sales) AS total FROM latest_sales_lines GROUP BY store, date)
SELECT now.date, COUNT(prior.store) AS n_stores, COUNT(*) - COUNT(prior.store) AS n_left_out,
       SUM(now.total) FILTER (WHERE prior.store IS NOT NULL) AS sales, SUM(prior.total) AS prior_sales,
       CASE WHEN SUM(prior.total) <> 0
            THEN CAST(SUM(now.total) FILTER (WHERE prior.store IS NOT NULL) AS DOUBLE) / CAST(SUM(prior.total) AS DOUBLE) - 1 END AS growth
FROM totals now LEFT JOIN totals prior ON prior.store = now.store AND prior.date = now.date - 364
GROUP BY now.date HAVING COUNT(prior.store) > 0
