-- The first five landed rows in feed order.
SELECT CAST(row_number() OVER (ORDER BY f.arrived_at, r.file_path, r.line_no) AS INTEGER) AS rn, r.*
FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path
ORDER BY rn LIMIT 5
