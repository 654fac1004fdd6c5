WITH w AS (SELECT store, date, SUM(weekly_sales) AS total_sales, MAX(isholiday) AS isholiday FROM clean_sales
           WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date HAVING SUM(weekly_sales) IS NOT NULL),
a AS (SELECT store, COUNT(*) FILTER (WHERE isholiday = 1) AS holiday_weeks,
             COUNT(*) FILTER (WHERE isholiday = 0) AS other_weeks,
             CAST(SUM(total_sales) FILTER (WHERE isholiday = 1) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE isholiday = 1), 0) AS avg_holiday,
             CAST(SUM(total_sales) FILTER (WHERE isholiday = 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE isholiday = 0), 0) AS avg_other
      FROM w GROUP BY store)
SELECT store, holiday_weeks, other_weeks, avg_holiday, avg_other, avg_holiday / NULLIF(avg_other, 0) - 1 AS lift FROM a
