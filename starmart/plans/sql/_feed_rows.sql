-- Landed rows with cleaned labels, calendar and clock attributes and their file's arrival.
SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
       regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name, regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
       regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type, regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
       regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line, regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
       r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
       CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday, r."time",
       CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute,
       r.quantity, r.tax_5_percent AS tax, r.sales AS total, r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path
