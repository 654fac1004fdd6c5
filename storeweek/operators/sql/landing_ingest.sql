SELECT s.file_path, s.line_no, s.store, s.dept, s.date, s.weekly_sales, s.isholiday
FROM sales_feed s
WHERE s.file_path IN (SELECT path FROM landed_objects WHERE starts_with(path, 'landing/sales/') AND ends_with(path, '.csv'))
