SELECT store, dept, date, weekly_sales, isholiday, CAST(year(date) AS INTEGER) AS year FROM clean_sales
