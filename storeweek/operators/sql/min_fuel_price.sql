SELECT store, date, MIN(fuel_price) AS min_fuel_price
FROM clean_features GROUP BY store, date
ORDER BY min_fuel_price NULLS FIRST, store NULLS FIRST, date NULLS FIRST
