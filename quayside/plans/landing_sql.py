"""Result SQL (DuckDB dialect) for the landing-zone jobs that SQL can state."""

LANDING_MANIFEST_SQL = """
SELECT file_id, feed, file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
       CASE WHEN contains(regexp_extract(file_path, '([^/]*)$', 1), '.')
            THEN lower(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '\\.([^.]*)$', 1)) ELSE '' END AS extension,
       CASE feed WHEN 'json' THEN 'json_array' WHEN 'txt' THEN 'delimited_posts' WHEN 'csv' THEN 'delimited_orders' END AS reader,
       size_bytes, landed_at
FROM landed_files
"""

REDELIVERED_FILES_SQL = """
SELECT file_id, file_path, first_file_id, delivery_no, same_body FROM (
  SELECT file_id, file_path, first_value(file_id) OVER w AS first_file_id,
         CAST(row_number() OVER w AS INTEGER) AS delivery_no, body = first_value(body) OVER w AS same_body
  FROM landed_files WINDOW w AS (PARTITION BY file_path ORDER BY landed_at, file_id))
WHERE delivery_no > 1
"""

# Verdicts of the staging rules are not expressible here, so this statement checks the volume columns only.
LANDING_VOLUME_DAILY_SQL = """
SELECT CAST(landed_at AS DATE) AS day, feed, count(*) AS deliveries, sum(size_bytes) AS bytes
FROM landed_files GROUP BY ALL
"""
