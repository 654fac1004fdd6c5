SELECT CAST(floor(f.unemployment) AS INTEGER) AS band, COUNT(*) AS n_rows,
       CAST(SUM(s.weekly_sales) AS DOUBLE) / COUNT(*) AS avg_weekly_sales
FROM clean_sales s JOIN clean_features f ON s.store = f.store AND s.date = f.date
WHERE f.unemployment IS NOT NULL AND s.weekly_sales IS NOT NULL
GROUP BY floor(f.unemployment)
