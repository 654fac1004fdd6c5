WITH f AS (SELECT DISTINCT store, date,
                  COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0) + COALESCE(markdown4, 0)
                  + COALESCE(markdown5, 0) AS total_markdown
           FROM clean_features WHERE store IS NOT NULL AND date IS NOT NULL),
c AS (SELECT store, date, COUNT(*) AS n FROM clean_sales GROUP BY store, date)
SELECT f.store, f.date, f.total_markdown,
       CASE WHEN f.total_markdown > 0 THEN 'offer' WHEN f.total_markdown = 0 THEN 'none' ELSE 'negative' END AS label,
       c.n AS n_sales_rows
FROM f JOIN c ON f.store = c.store AND f.date = c.date
