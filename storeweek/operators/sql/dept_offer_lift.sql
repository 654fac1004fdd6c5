WITH f AS (SELECT store, date, COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0)
                               + COALESCE(markdown4, 0) + COALESCE(markdown5, 0) AS tm
           FROM clean_features WHERE store IS NOT NULL AND date IS NOT NULL),
p AS (SELECT s.dept, s.weekly_sales, f.tm FROM clean_sales s JOIN f ON s.store = f.store AND s.date = f.date
      WHERE s.dept IS NOT NULL),
a AS (SELECT dept,
             COUNT(weekly_sales) FILTER (WHERE tm > 0) AS rows_with,
             COUNT(weekly_sales) FILTER (WHERE tm = 0) AS rows_without,
             CAST(SUM(weekly_sales) FILTER (WHERE tm > 0) AS DOUBLE) / NULLIF(COUNT(weekly_sales) FILTER (WHERE tm > 0), 0) AS avg_with,
             CAST(SUM(weekly_sales) FILTER (WHERE tm = 0) AS DOUBLE) / NULLIF(COUNT(weekly_sales) FILTER (WHERE tm = 0), 0) AS avg_without
      FROM p GROUP BY dept)
SELECT dept, rows_with, rows_without, avg_with, avg_without, avg_with / NULLIF(avg_without, 0) - 1 AS lift FROM a
