WITH y AS (SELECT dept, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS total_sales
           FROM clean_sales WHERE dept IS NOT NULL AND date IS NOT NULL GROUP BY dept, year(date))
SELECT a.dept, a.year, a.total_sales, b.total_sales AS prev_total,
       CAST(a.total_sales AS DOUBLE) / NULLIF(CAST(b.total_sales AS DOUBLE), 0) - 1 AS growth
FROM y a LEFT JOIN y b ON a.dept = b.dept AND b.year = a.year - 1
