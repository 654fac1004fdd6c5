SELECT store AS top_store, COUNT(*) AS weeks_as_top_store
FROM (SELECT store, date,
             row_number() OVER (PARTITION BY date ORDER BY SUM(weekly_sales) DESC NULLS LAST, store) AS rn
      FROM clean_sales WHERE store IS NOT NULL AND date IS NOT NULL
      GROUP BY store, date) AS w
WHERE rn = 1 GROUP BY store ORDER BY weeks_as_top_store DESC, top_store
