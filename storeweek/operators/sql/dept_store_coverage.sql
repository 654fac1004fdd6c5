SELECT dept, COUNT(DISTINCT store) AS n_stores, COUNT(DISTINCT date) AS n_weeks,
       COUNT(DISTINCT CASE WHEN store IS NOT NULL AND date IS NOT NULL THEN (store, date) END) AS n_store_weeks,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM clean_sales WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL
GROUP BY dept
