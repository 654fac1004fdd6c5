SELECT f.unemployment, s.store, s.dept,
       CAST(SUM(s.weekly_sales) AS DOUBLE) / COUNT(s.weekly_sales) AS avg_weekly_sales
FROM clean_sales s JOIN clean_features f ON s.store = f.store AND s.date = f.date
WHERE f.unemployment >= 8.0
GROUP BY s.store, s.dept, f.unemployment
ORDER BY f.unemployment DESC, s.store, s.dept
