SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, f.temperature, f.fuel_price,
       f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.cpi, f.unemployment
FROM clean_sales s JOIN clean_features f ON s.store = f.store AND s.date = f.date
