-- Clean sales: typed fields, normalised flag, whole-row duplicates removed.
SELECT DISTINCT
    TRY_CAST(CASE WHEN regexp_full_match(trim(store), '-?[0-9]+') THEN trim(store) END AS BIGINT) AS store,
    TRY_CAST(CASE WHEN regexp_full_match(trim(dept), '-?[0-9]+') THEN trim(dept) END AS INTEGER) AS dept,
    TRY_CAST(CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
            regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
            lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') || '-' ||
            lpad(regexp_extract(trim(date), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')
        WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(date)
    END AS DATE) AS date,
    TRY_CAST(CASE WHEN regexp_full_match(trim(weekly_sales), '-?[0-9]+(\.[0-9]{0,2})?') THEN trim(weekly_sales) END
             AS DECIMAL(18, 2)) AS weekly_sales,
    CASE WHEN lower(trim(isholiday)) IN ('true', '1') THEN 1 ELSE 0 END AS isholiday
FROM sales_feed
