SELECT store, date, SUM(weekly_sales) AS total_sales, COUNT(*) AS n_rows,
       COUNT(DISTINCT dept) AS n_depts, MAX(isholiday) AS isholiday
FROM clean_sales WHERE store IS NOT NULL AND date IS NOT NULL
GROUP BY store, date
