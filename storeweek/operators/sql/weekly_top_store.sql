SELECT date, store AS top_store, total_sales
FROM (SELECT store, date, SUM(weekly_sales) AS total_sales,
             row_number() OVER (PARTITION BY date ORDER BY SUM(weekly_sales) DESC NULLS LAST, store) AS rn
      FROM clean_sales WHERE store IS NOT NULL AND date IS NOT NULL
      GROUP BY store, date) AS w
WHERE rn = 1 ORDER BY date
