SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       SUM(markdown1) AS md1_total, SUM(markdown2) AS md2_total, SUM(markdown3) AS md3_total,
       SUM(markdown4) AS md4_total, SUM(markdown5) AS md5_total,
       SUM(COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0) + COALESCE(markdown4, 0)
           + COALESCE(markdown5, 0)) AS total_markdown,
       COUNT(*) FILTER (WHERE COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0)
                              + COALESCE(markdown4, 0) + COALESCE(markdown5, 0) > 0) AS offer_rows
FROM clean_features WHERE date IS NOT NULL
GROUP BY year(date), month(date)
