WITH l AS (SELECT file_path FROM sales_feed UNION ALL SELECT file_path FROM feature_feed),
c AS (SELECT file_path, COUNT(*) AS n FROM l GROUP BY file_path)
SELECT o.path, o.size_bytes, o.modified_at, COALESCE(c.n, 0) AS n_lines
FROM landed_objects o LEFT JOIN c ON o.path = c.file_path
WHERE ends_with(o.path, '.csv')
