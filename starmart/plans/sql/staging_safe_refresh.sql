-- Rows of the staging tables without the newest landed file, after a stopped refresh and after a complete one.
SELECT r.table_name, r.row_count - COUNT(n.file_path) AS rows_before, r.row_count - COUNT(n.file_path) AS rows_stopped, r.row_count AS rows_after
FROM raw_to_staging_load r
LEFT JOIN (SELECT file_path, "time" FROM _feed_rows
           WHERE file_path = (SELECT arg_max(file_path, (arrived_at, file_path)) FROM _feed_rows)) n
  ON r.table_name <> 'stg_time' OR (n."time" IS NOT NULL AND strpos(n."time", '.') = 0)
GROUP BY r.table_name, r.row_count
