SELECT DISTINCT f.date, f.store, f.fuel_price
FROM clean_features f
JOIN (SELECT date, MIN(fuel_price) AS p FROM clean_features
      WHERE store IS NOT NULL AND date IS NOT NULL AND fuel_price IS NOT NULL GROUP BY date) m
  ON f.date = m.date AND f.fuel_price = m.p
WHERE f.store IS NOT NULL
ORDER BY f.date, f.store
