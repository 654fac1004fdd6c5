WITH u AS (SELECT * FROM typed_sales_lines
           WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL)
SELECT store, dept, date, COUNT(DISTINCT weekly_sales) AS n_amounts,
       arg_min(weekly_sales, (arrived_at, file_path, line_no)) AS first_amount,
       arg_max(weekly_sales, (arrived_at, file_path, line_no)) AS last_amount,
       arg_max(weekly_sales, (arrived_at, file_path, line_no)) - arg_min(weekly_sales, (arrived_at, file_path, line_no)) AS delta
FROM u GROUP BY store, dept, date HAVING COUNT(DISTINCT weekly_sales) >= 2
