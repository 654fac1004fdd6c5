WITH dw AS (SELECT dept, date, SUM(weekly_sales) AS t FROM clean_sales
            WHERE dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY dept, date),
m AS (SELECT dept, CAST(SUM(t) AS DOUBLE) / COUNT(*) AS mean_total FROM dw GROUP BY dept)
SELECT dw.dept, CAST(weekofyear(dw.date) AS INTEGER) AS week_of_year, COUNT(*) AS n_weeks,
       CAST(SUM(dw.t) AS DOUBLE) / COUNT(*) AS avg_total,
       (CAST(SUM(dw.t) AS DOUBLE) / COUNT(*)) / NULLIF(ANY_VALUE(m.mean_total), 0) AS seasonal_index
FROM dw JOIN m ON dw.dept = m.dept
GROUP BY dw.dept, weekofyear(dw.date)
