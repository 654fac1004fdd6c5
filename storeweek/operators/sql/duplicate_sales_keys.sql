SELECT store, dept, date, COUNT(*) AS n_rows, COUNT(DISTINCT weekly_sales) AS n_amounts,
       MIN(weekly_sales) AS min_amount, MAX(weekly_sales) AS max_amount
FROM clean_sales WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
GROUP BY store, dept, date HAVING COUNT(*) >= 2
