WITH lines AS (
    SELECT store, dept, date, arrived_at, weekly_sales, isholiday FROM typed_sales_lines
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, date, arrived_at ORDER BY file_path DESC, line_no DESC) = 1
),
starts AS (
    SELECT * FROM lines
    WINDOW s AS (PARTITION BY store, dept, date ORDER BY arrived_at)
    QUALIFY row_number() OVER s = 1 OR weekly_sales <> lag(weekly_sales) OVER s OR isholiday <> lag(isholiday) OVER s
)
SELECT store, dept, date, row_number() OVER s AS version, weekly_sales, isholiday, arrived_at AS valid_from, lead(arrived_at) OVER s AS valid_to
FROM starts WINDOW s AS (PARTITION BY store, dept, date ORDER BY arrived_at)
