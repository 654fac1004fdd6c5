WITH earlier AS (
    SELECT store, dept, date, weekly_sales, isholiday FROM typed_sales_lines
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL AND arrived_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY store, dept, date ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT date, COUNT(*) FILTER (WHERE e.store IS NULL) AS n_new,
       COUNT(*) FILTER (WHERE e.weekly_sales <> l.weekly_sales OR e.isholiday <> l.isholiday) AS n_changed,
       COALESCE(SUM(e.weekly_sales), 0) AS sales_before, SUM(l.weekly_sales) AS sales_after
FROM latest_sales_lines l LEFT JOIN earlier e USING (store, dept, date)
GROUP BY date HAVING n_new + n_changed > 0
