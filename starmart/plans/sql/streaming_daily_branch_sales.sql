-- Daily sales per branch and city by sale date over each landed line once; rows arriving 72 hours or more after the sale day's midnight UTC counted apart.
SELECT full_date, branch_name, city,
       COUNT(*) FILTER (WHERE NOT late) AS on_time_rows,
       CAST(SUM(sales) FILTER (WHERE NOT late) AS DECIMAL(38,10)) AS on_time_sales,
       COUNT(*) FILTER (WHERE late) AS late_rows
FROM (SELECT r."date" AS full_date, regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name, regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city, r.sales,
             epoch_us(f.arrived_at) >= (CAST(r."date" - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000 AS late
      FROM streaming_raw_landing r JOIN feed_files f ON f.file_path = r.file_path) s
WHERE full_date IS NOT NULL AND branch_name IS NOT NULL AND city IS NOT NULL
GROUP BY full_date, branch_name, city
