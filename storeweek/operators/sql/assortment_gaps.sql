WITH u AS (
    SELECT store, dept, date, type, weekly_sales, sum(weekly_sales) OVER (PARTITION BY store, date) AS all_depts
    FROM latest_sales_lines JOIN clean_stores USING (store) WHERE type IS NOT NULL
),
present AS (SELECT store, type, sum(weekly_sales) AS total, count(DISTINCT date) AS weeks FROM u GROUP BY ALL),
offered AS (
    SELECT type, dept, count(DISTINCT store) AS n_carriers, sum(weekly_sales)::DOUBLE / nullif(sum(all_depts)::DOUBLE, 0) AS share FROM u GROUP BY ALL
)
SELECT store, dept, type, (SELECT count(*) - 1 FROM present p WHERE p.type = s.type) AS n_peers, n_carriers, share, share * total::DOUBLE / weeks AS expected_sales
FROM present s JOIN offered USING (type) ANTI JOIN u USING (store, dept)
