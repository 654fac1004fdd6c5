-- The latest delivered sales line of each store, department and week.
SELECT store, dept, date, weekly_sales, isholiday, arrived_at FROM typed_sales_lines
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, dept, date ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
