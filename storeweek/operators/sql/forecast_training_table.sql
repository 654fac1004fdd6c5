WITH known AS (
    SELECT n.store, n.dept, n.date, n.date - l.date AS lag, l.weekly_sales
    FROM latest_sales_lines n JOIN typed_sales_lines l
        ON l.store = n.store AND l.dept = n.dept AND n.date - l.date IN (7, 14, 28, 364) AND l.arrived_at < n.date
    WHERE l.weekly_sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n.store, n.dept, n.date, l.date ORDER BY l.arrived_at DESC, l.file_path DESC, l.line_no DESC) = 1
),
lags AS (
    SELECT store, dept, date, max(weekly_sales) FILTER (lag = 7) AS sales_1w, max(weekly_sales) FILTER (lag = 14) AS sales_2w,
        max(weekly_sales) FILTER (lag = 28) AS sales_4w, max(weekly_sales) FILTER (lag = 364) AS sales_52w
    FROM known GROUP BY ALL
),
conditions AS (
    SELECT n.store, n.date, f.date AS conditions_date, fuel_price, cpi, unemployment
    FROM (SELECT DISTINCT store, date FROM latest_sales_lines) n JOIN typed_feature_lines f ON f.store = n.store AND f.date < n.date AND f.arrived_at < n.date
    QUALIFY row_number() OVER (PARTITION BY n.store, n.date ORDER BY f.date DESC, f.arrived_at DESC, f.file_path DESC, f.line_no DESC) = 1
)
SELECT store, dept, date, weekly_sales, isholiday, sales_1w, sales_2w, sales_4w, sales_52w, conditions_date, fuel_price, cpi, unemployment
FROM latest_sales_lines LEFT JOIN lags USING (store, dept, date) LEFT JOIN conditions USING (store, date)
