WITH t AS (
    SELECT file_path, line_no, store AS s_raw, dept AS d_raw, date AS dt_raw, weekly_sales AS w_raw, isholiday AS h_raw,
           regexp_full_match(trim(store), '-?[0-9]+') AND TRY_CAST(trim(store) AS BIGINT) IS NOT NULL AS ok_store,
           regexp_full_match(trim(dept), '-?[0-9]+') AND TRY_CAST(trim(dept) AS INTEGER) IS NOT NULL AS ok_dept,
           TRY_CAST(CASE
               WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
                   regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
                   lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') || '-' ||
                   lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')
               WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(date)
           END AS DATE) IS NOT NULL AS ok_date,
           (regexp_full_match(trim(weekly_sales), '-?[0-9]+(\.[0-9]{0,2})?')
              AND TRY_CAST(trim(weekly_sales) AS DECIMAL(18, 2)) IS NOT NULL)
             OR weekly_sales IS NULL OR trim(weekly_sales) IN ('', 'NA') AS ok_amount
    FROM sales_feed)
SELECT file_path, line_no,
       CASE WHEN NOT coalesce(ok_store, false) THEN 'bad_store' WHEN NOT coalesce(ok_dept, false) THEN 'bad_dept'
            WHEN NOT ok_date THEN 'bad_date' ELSE 'bad_amount' END AS reason,
       coalesce(s_raw, '') || ',' || coalesce(d_raw, '') || ',' || coalesce(dt_raw, '') || ',' || coalesce(w_raw, '') || ','
         || coalesce(h_raw, '') AS raw_line
FROM t
WHERE NOT coalesce(ok_store, false) OR NOT coalesce(ok_dept, false) OR NOT ok_date OR NOT coalesce(ok_amount, false)
