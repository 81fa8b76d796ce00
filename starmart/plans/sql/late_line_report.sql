-- Per accepted file: landed rows, rows dated more than three days before arrival, greatest lateness.
SELECT a.file_path, COALESCE(s.landed_rows, 0) AS landed_rows, COALESCE(s.late_rows, 0) AS late_rows, s.max_days_late
FROM (SELECT f.file_path FROM feed_files f
      WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv')
        AND f.file_path NOT IN (SELECT file_path FROM landing_quarantine)) a
LEFT JOIN (
  SELECT r.file_path, COUNT(*) AS landed_rows,
         COUNT(*) FILTER (WHERE r."date" < CAST(timezone('UTC', f.arrived_at) AS DATE) - 3) AS late_rows,
         CAST(MAX(CAST(timezone('UTC', f.arrived_at) AS DATE) - r."date") AS INTEGER) AS max_days_late
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path
  GROUP BY r.file_path) s ON s.file_path = a.file_path
