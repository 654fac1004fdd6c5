WITH s AS (SELECT DISTINCT store, dept, date FROM clean_sales
           WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL),
g AS (SELECT store, dept, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_weeks FROM s GROUP BY store, dept)
SELECT g.store, g.dept, g.first_date, g.last_date, g.n_weeks,
       CASE WHEN bool_and((s.date - g.first_date) % 7 = 0)
            THEN CAST((g.last_date - g.first_date) / 7 + 1 - g.n_weeks AS BIGINT) END AS n_missing
FROM g JOIN s ON g.store = s.store AND g.dept = s.dept
GROUP BY g.store, g.dept, g.first_date, g.last_date, g.n_weeks
