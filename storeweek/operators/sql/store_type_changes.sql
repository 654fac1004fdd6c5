WITH t AS (SELECT store, CASE WHEN upper(trim(type)) <> '' THEN upper(trim(type)) END AS type, updated_at FROM store_master),
k AS (SELECT * FROM t WHERE type IS NOT NULL)
SELECT store, COUNT(DISTINCT type) AS n_types,
       arg_min(type, (updated_at, type)) AS first_type,
       arg_max(type, (updated_at, type)) AS last_type
FROM k GROUP BY store HAVING COUNT(DISTINCT type) >= 2
