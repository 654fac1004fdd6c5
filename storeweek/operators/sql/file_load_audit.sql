WITH r AS (SELECT t.file_path, COUNT(*) AS n_rejected
      FROM typed_sales_lines t JOIN sales_feed f ON t.file_path = f.file_path AND t.line_no = f.line_no
      WHERE t.store IS NULL OR t.dept IS NULL OR t.date IS NULL
         OR (t.weekly_sales IS NULL AND f.weekly_sales IS NOT NULL AND trim(f.weekly_sales) NOT IN ('', 'NA'))
      GROUP BY t.file_path)
SELECT t.file_path, MAX(t.arrived_at) AS arrived_at, COUNT(*) AS n_lines,
       COALESCE(ANY_VALUE(r.n_rejected), 0) AS n_rejected,
       MIN(t.date) AS first_date, MAX(t.date) AS last_date, COUNT(DISTINCT t.date) AS n_weeks
FROM typed_sales_lines t LEFT JOIN r ON t.file_path = r.file_path
GROUP BY t.file_path
