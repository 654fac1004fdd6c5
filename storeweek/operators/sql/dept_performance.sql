SELECT dept, SUM(weekly_sales) AS total_sales, COUNT(DISTINCT date) AS weeks,
       CAST(SUM(weekly_sales) AS DOUBLE) / NULLIF(COUNT(DISTINCT date), 0) AS avg_per_week
FROM clean_sales GROUP BY dept ORDER BY total_sales DESC NULLS LAST, dept NULLS FIRST
