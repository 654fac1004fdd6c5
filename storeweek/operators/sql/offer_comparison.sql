WITH md AS (SELECT store, date, COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0)
                               + COALESCE(markdown4, 0) + COALESCE(markdown5, 0) AS tm FROM clean_features),
weeks AS (
    SELECT s.store, s.date, f.tm > 0 AS offer, SUM(s.weekly_sales) AS total
    FROM clean_sales s JOIN md f ON s.store = f.store AND s.date = f.date
    WHERE f.tm >= 0
    GROUP BY s.store, s.date, f.tm > 0)
SELECT store,
       COUNT(*) FILTER (WHERE offer) AS weeks_with,
       COUNT(*) FILTER (WHERE NOT offer) AS weeks_without,
       CAST(SUM(total) FILTER (WHERE offer) AS DOUBLE) / NULLIF(COUNT(total) FILTER (WHERE offer), 0) AS avg_with,
       CAST(SUM(total) FILTER (WHERE NOT offer) AS DOUBLE) / NULLIF(COUNT(total) FILTER (WHERE NOT offer), 0) AS avg_without,
       (CAST(SUM(total) FILTER (WHERE offer) AS DOUBLE) / NULLIF(COUNT(total) FILTER (WHERE offer), 0))
         / NULLIF(CAST(SUM(total) FILTER (WHERE NOT offer) AS DOUBLE) / NULLIF(COUNT(total) FILTER (WHERE NOT offer), 0), 0)
         - 1 AS lift
FROM weeks GROUP BY store
