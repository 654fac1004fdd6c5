WITH r AS (SELECT store, date, MAX(fuel_price) AS fp, MAX(CASE WHEN cpi <> 0 THEN cpi END) AS cp,
                  MAX(unemployment) AS un
           FROM clean_features WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)
SELECT a.store, a.date,
       (SELECT b.fp FROM r b WHERE b.store = a.store AND b.date <= a.date AND b.fp IS NOT NULL ORDER BY b.date DESC LIMIT 1) AS fuel_price,
       (SELECT b.cp FROM r b WHERE b.store = a.store AND b.date <= a.date AND b.cp IS NOT NULL ORDER BY b.date DESC LIMIT 1) AS cpi,
       (SELECT b.un FROM r b WHERE b.store = a.store AND b.date <= a.date AND b.un IS NOT NULL ORDER BY b.date DESC LIMIT 1) AS unemployment,
       CAST((a.fp IS NULL AND EXISTS (SELECT 1 FROM r b WHERE b.store = a.store AND b.date < a.date AND b.fp IS NOT NULL)) AS INTEGER)
     + CAST((a.cp IS NULL AND EXISTS (SELECT 1 FROM r b WHERE b.store = a.store AND b.date < a.date AND b.cp IS NOT NULL)) AS INTEGER)
     + CAST((a.un IS NULL AND EXISTS (SELECT 1 FROM r b WHERE b.store = a.store AND b.date < a.date AND b.un IS NOT NULL)) AS INTEGER)
       AS filled
FROM r a
