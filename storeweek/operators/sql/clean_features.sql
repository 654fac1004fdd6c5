-- Clean features: typed fields, normalised flag, whole-row duplicates removed.
SELECT DISTINCT
    TRY_CAST(CASE WHEN regexp_full_match(trim(store), '-?[0-9]+') THEN trim(store) END AS BIGINT) AS store,
    TRY_CAST(CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
            regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
            lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') || '-' ||
            lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')
        WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(date)
    END AS DATE) AS date,
    TRY_CAST(CASE WHEN regexp_full_match(trim(temperature), '-?[0-9]+(\.[0-9]*)?') THEN trim(temperature) END AS DOUBLE) AS temperature,
    TRY_CAST(CASE WHEN regexp_full_match(trim(fuel_price), '-?[0-9]+(\.[0-9]*)?') THEN trim(fuel_price) END AS DOUBLE) AS fuel_price,
    TRY_CAST(CASE WHEN regexp_full_match(trim(markdown1), '-?[0-9]+(\.[0-9]{0,2})?') THEN trim(markdown1) END AS DECIMAL(18, 2)) AS markdown1,
    TRY_CAST(CASE WHEN regexp_full_match(trim(markdown2), '-?[0-9]+(\.[0-9]{0,2})?') THEN trim(markdown2) END AS DECIMAL(18, 2)) AS markdown2,
    TRY_CAST(CASE WHEN regexp_full_match(trim(markdown3), '-?[0-9]+(\.[0-9]{0,2})?') THEN trim(markdown3) END AS DECIMAL(18, 2)) AS markdown3,
    TRY_CAST(CASE WHEN regexp_full_match(trim(markdown4), '-?[0-9]+(\.[0-9]{0,2})?') THEN trim(markdown4) END AS DECIMAL(18, 2)) AS markdown4,
    TRY_CAST(CASE WHEN regexp_full_match(trim(markdown5), '-?[0-9]+(\.[0-9]{0,2})?') THEN trim(markdown5) END AS DECIMAL(18, 2)) AS markdown5,
    TRY_CAST(CASE WHEN regexp_full_match(trim(cpi), '-?[0-9]+(\.[0-9]*)?') THEN trim(cpi) END AS DOUBLE) AS cpi,
    TRY_CAST(CASE WHEN regexp_full_match(trim(unemployment), '-?[0-9]+(\.[0-9]*)?') THEN trim(unemployment) END AS DOUBLE) AS unemployment,
    CASE WHEN lower(trim(isholiday)) IN ('true', '1') THEN 1 ELSE 0 END AS isholiday
FROM feature_feed
