SELECT s.store,
       AVG(CASE WHEN f.cpi IS NULL OR f.cpi = 0 THEN 0.0 ELSE CAST(s.weekly_sales AS DOUBLE) / f.cpi END)
         AS avg_customer_visits
FROM clean_sales s
JOIN clean_features f ON s.store = f.store AND s.date = f.date
JOIN clean_stores t ON s.store = t.store
WHERE t.type = 'B' AND month(s.date) = 4
GROUP BY s.store
ORDER BY avg_customer_visits DESC, s.store
