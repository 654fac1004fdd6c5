WITH totals AS (SELECT store, date, sum(weekly_sales)::DOUBLE AS total FROM latest_sales_lines GROUP BY ALL),
pairs AS (
    SELECT a.store, b.store AS control_store, count(*) AS n_weeks, corr(a.total, b.total) AS correlation
    FROM totals a JOIN totals b ON a.date = b.date AND a.store <> b.store
    GROUP BY ALL HAVING count(*) >= 52 AND min(a.total) < max(a.total) AND min(b.total) < max(b.total)
)
SELECT store, row_number() OVER (PARTITION BY store ORDER BY round(correlation, 9) DESC, control_store) AS rank, control_store, n_weeks, correlation
FROM pairs QUALIFY rank <= 5
