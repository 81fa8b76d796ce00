-- Landed rows per part of day; a missing or fractional time is Unknown.
SELECT CASE WHEN h IS NULL THEN 'Unknown' WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_bucket,
       COUNT(*) AS "rows"
FROM (SELECT CASE WHEN "time" IS NOT NULL AND strpos("time", '.') = 0 THEN CAST(substr("time", 1, 2) AS INTEGER) END AS h
      FROM raw_typed_landing) r
GROUP BY 1
