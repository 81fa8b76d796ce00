-- Clock attributes of landed rows with a whole-second time.
SELECT file_path, line_no, invoice_id, "time", h AS hour, CAST(substr("time", 4, 2) AS INTEGER) AS minute,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm, CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon' WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_bucket
FROM (SELECT *, CAST(substr("time", 1, 2) AS INTEGER) AS h FROM raw_typed_landing
      WHERE "time" IS NOT NULL AND strpos("time", '.') = 0) r
