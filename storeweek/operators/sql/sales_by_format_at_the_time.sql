WITH weeks AS (
    SELECT store, date, SUM(weekly_sales) AS total FROM clean_sales
    WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date HAVING SUM(weekly_sales) IS NOT NULL
),
formats AS (SELECT store, upper(trim(type)) AS type, updated_at FROM store_master WHERE trim(type) <> ''),
dated AS (
    SELECT w.*, f.type FROM weeks w LEFT JOIN formats f ON f.store = w.store
    QUALIFY row_number() OVER (PARTITION BY w.store, w.date ORDER BY
        (timezone('UTC', f.updated_at) <= CAST(w.date AS TIMESTAMP)) DESC,
        CASE WHEN timezone('UTC', f.updated_at) <= CAST(w.date AS TIMESTAMP) THEN -epoch_us(f.updated_at) ELSE epoch_us(f.updated_at) END,
        f.type DESC) = 1
)
SELECT year(date) AS year, type, COUNT(DISTINCT store) AS n_stores, COUNT(*) AS n_store_weeks, SUM(total) AS total_sales,
       CAST(SUM(total) AS DOUBLE) / COUNT(*) AS avg_store_week
FROM dated GROUP BY ALL
