WITH sales AS (
    SELECT store, date, SUM(weekly_sales) AS total_sales, COUNT(*) AS n_depts, MAX(isholiday) AS isholiday
    FROM latest_sales_lines GROUP BY store, date
),
conditions AS (
    SELECT * FROM typed_feature_lines WHERE store IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, date ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT store, date, s.total_sales, COALESCE(s.n_depts, 0) AS n_depts, COALESCE(s.isholiday, c.isholiday) AS isholiday,
       c.temperature, c.fuel_price, c.markdown1, c.markdown2, c.markdown3, c.markdown4, c.markdown5, c.cpi, c.unemployment,
       c.arrived_at AS features_at, t.type, t.size
FROM sales s FULL JOIN conditions c USING (store, date) LEFT JOIN clean_stores t USING (store)
