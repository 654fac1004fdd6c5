-- Clean stores: one current row per store; latest updated_at, then greatest type, then greatest size.
SELECT store, type, size, updated_at
FROM (
    SELECT store, type, size, updated_at,
           row_number() OVER (PARTITION BY store
                              ORDER BY updated_at DESC, type DESC NULLS LAST, size DESC NULLS LAST) AS rn
    FROM (SELECT store,
                 CASE WHEN upper(trim(type)) <> '' THEN upper(trim(type)) END AS type,
                 size, updated_at
          FROM store_master) AS t
) AS r
WHERE rn = 1
