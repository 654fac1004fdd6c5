WITH landed AS (
    SELECT 'sales' AS feed, date, COUNT(*) AS n_lines, SUM(COALESCE(weekly_sales, 0)) AS amount FROM typed_sales_lines GROUP BY date
    UNION ALL
    SELECT 'features', date, COUNT(*), SUM(COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0) + COALESCE(markdown4, 0) + COALESCE(markdown5, 0))
    FROM typed_feature_lines GROUP BY date
),
stored AS (
    SELECT 'sales' AS feed, date, COUNT(*) AS n_rows, SUM(COALESCE(weekly_sales, 0)) AS amount FROM clean_sales GROUP BY date
    UNION ALL
    SELECT 'features', date, COUNT(*), SUM(COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0) + COALESCE(markdown4, 0) + COALESCE(markdown5, 0))
    FROM clean_features GROUP BY date
)
SELECT l.feed, l.date, n_lines, n_lines - n_rows AS n_copies, n_rows, l.amount AS landed_amount, s.amount AS stored_amount
FROM landed l JOIN stored s ON l.feed = s.feed AND l.date IS NOT DISTINCT FROM s.date
