SELECT store, dept, date, weekly_sales, isholiday, loaded_at
FROM (SELECT store, dept, date, weekly_sales, isholiday, arrived_at AS loaded_at,
             row_number() OVER (PARTITION BY store, dept, date
                                ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
      FROM typed_sales_lines
      WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL) t
WHERE rn = 1
