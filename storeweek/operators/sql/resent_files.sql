WITH files AS (
    SELECT 'sales' AS feed, file_path, COUNT(*) AS n_lines, MIN(arrived_at) AS arrived_at,
           list_sort(list_distinct(list([COALESCE(store, ''), COALESCE(dept, ''), COALESCE(date, ''), COALESCE(weekly_sales, ''), COALESCE(isholiday, '')]))) AS content
    FROM sales_feed GROUP BY file_path
    UNION ALL
    SELECT 'features', file_path, COUNT(*), MIN(arrived_at),
           list_sort(list_distinct(list([COALESCE(store, ''), COALESCE(date, ''), COALESCE(temperature, ''), COALESCE(fuel_price, ''),
               COALESCE(markdown1, ''), COALESCE(markdown2, ''), COALESCE(markdown3, ''), COALESCE(markdown4, ''), COALESCE(markdown5, ''),
               COALESCE(cpi, ''), COALESCE(unemployment, ''), COALESCE(isholiday, '')])))
    FROM feature_feed GROUP BY file_path
),
dated AS (
    SELECT *, first_value(file_path) OVER same AS original_path, first_value(arrived_at) OVER same AS first_at
    FROM files WINDOW same AS (PARTITION BY feed, content ORDER BY arrived_at, file_path)
)
SELECT feed, file_path, original_path, n_lines, CAST(floor((epoch_us(arrived_at) - epoch_us(first_at)) / 86400000000.0) AS INTEGER) AS days_later
FROM dated WHERE file_path <> original_path
