SELECT date, COUNT(DISTINCT store) AS n_stores, MIN(fuel_price) AS min_price, AVG(fuel_price) AS avg_price,
       MAX(fuel_price) AS max_price
FROM (SELECT DISTINCT store, date, fuel_price FROM clean_features
      WHERE store IS NOT NULL AND date IS NOT NULL AND fuel_price IS NOT NULL) t
GROUP BY date
