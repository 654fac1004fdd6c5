SELECT s.store, s.date, SUM(s.weekly_sales) AS total_sales_with_offers, MAX(f.tm) AS total_markdown
FROM clean_sales s
JOIN (SELECT store, date, COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0)
                        + COALESCE(markdown4, 0) + COALESCE(markdown5, 0) AS tm
      FROM clean_features) f ON s.store = f.store AND s.date = f.date
WHERE f.tm > 0
GROUP BY s.store, s.date ORDER BY total_sales_with_offers DESC NULLS LAST, s.store, s.date
