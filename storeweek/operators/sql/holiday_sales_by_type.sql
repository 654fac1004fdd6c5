SELECT CASE WHEN GROUPING(t.type) = 1 THEN 'ALL' ELSE t.type END AS type,
       CAST(SUM(s.weekly_sales) AS DOUBLE) / COUNT(s.weekly_sales) AS avg_sales
FROM clean_sales s JOIN clean_stores t ON s.store = t.store
WHERE s.isholiday = 1
GROUP BY ROLLUP (t.type)
ORDER BY GROUPING(t.type), t.type NULLS FIRST
