WITH w AS (SELECT store, dept, date, SUM(weekly_sales) AS weekly_total FROM clean_sales
           WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL
           GROUP BY store, dept, date)
SELECT a.store, a.dept, a.date, a.weekly_total, CAST(COUNT(*) AS INTEGER) AS n_weeks,
       CAST(SUM(b.weekly_total) AS DOUBLE) / COUNT(*) AS rolling_avg
FROM w a JOIN w b ON a.store = b.store AND a.dept = b.dept AND b.date BETWEEN a.date - 21 AND a.date
GROUP BY a.store, a.dept, a.date, a.weekly_total
