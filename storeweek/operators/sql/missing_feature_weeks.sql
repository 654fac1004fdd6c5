SELECT s.store, s.date, COUNT(*) AS n_rows, SUM(s.weekly_sales) AS total_sales
FROM clean_sales s
WHERE s.store IS NOT NULL AND s.date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_features f WHERE f.store = s.store AND f.date = s.date)
GROUP BY s.store, s.date
