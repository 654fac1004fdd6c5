WITH t AS (
    SELECT file_path, line_no, store, date,
           [temperature, fuel_price, cpi, unemployment] AS measures,
           [markdown1, markdown2, markdown3, markdown4, markdown5] AS amounts
    FROM feature_feed),
c AS (
    SELECT file_path, line_no,
           TRY_CAST(CASE WHEN regexp_full_match(trim(store), '-?[0-9]+') THEN trim(store) END AS BIGINT) IS NOT NULL AS ok_store,
           TRY_CAST(CASE
               WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
                   regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
                   lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') || '-' ||
                   lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')
               WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(date)
           END AS DATE) IS NOT NULL AS ok_date,
           list_bool_and(list_transform(measures, lambda m: m IS NULL OR trim(m) IN ('', 'NA', 'NaN')
               OR (regexp_full_match(trim(m), '-?[0-9]+(\.[0-9]*)?') AND TRY_CAST(trim(m) AS DOUBLE) IS NOT NULL)))
           AND list_bool_and(list_transform(amounts, lambda m: m IS NULL OR trim(m) IN ('', 'NA', 'NaN')
               OR (regexp_full_match(trim(m), '-?[0-9]+(\.[0-9]{0,2})?') AND TRY_CAST(trim(m) AS DECIMAL(18, 2)) IS NOT NULL)))
             AS ok_numbers
    FROM t)
SELECT file_path, line_no,
       CASE WHEN NOT ok_store THEN 'bad_store' WHEN NOT ok_date THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM c WHERE NOT ok_store OR NOT ok_date OR NOT ok_numbers
