WITH l AS (SELECT file_path, date,
                  CAST(floor((epoch_us(arrived_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0)
                       AS INTEGER) AS delay
           FROM typed_sales_lines WHERE date IS NOT NULL)
SELECT date, COUNT(*) AS n_late_lines, COUNT(DISTINCT file_path) AS n_late_files, MAX(delay) AS max_delay_days
FROM l WHERE delay > 14 GROUP BY date
