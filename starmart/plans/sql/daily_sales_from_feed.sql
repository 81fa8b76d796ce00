-- Sales and invoices per sale date after a first load, oldest first.
SELECT CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS rn, full_date, total_sales, invoices
FROM (SELECT d.full_date, SUM(f.total) AS total_sales, COUNT(*) AS invoices
      FROM (SELECT c.invoice_id, b.branch_id, cu.customer_id, p.product_id, d.date_id, t.time_id, pm.payment_id,
       c.quantity, c.tax, c.total, c.cogs, c.gross_income, c.gross_margin_percentage, c.rating
FROM (SELECT * FROM (
    SELECT w.*, row_number() OVER (PARTITION BY invoice_id ORDER BY arrived_at, file_path, line_no) AS k
    FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
    WHERE invoice_id IS NOT NULL AND branch_name IS NOT NULL AND city IS NOT NULL AND customer_type IS NOT NULL
      AND product_line IS NOT NULL AND full_date IS NOT NULL AND "time" IS NOT NULL AND strpos("time", '.') = 0
      AND payment_method IS NOT NULL
  ) x WHERE k = 1) c
JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS branch_id, branch_name, city
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY branch_name, city ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE TRUE
) m
WHERE k = 1) b ON b.branch_name = c.branch_name AND b.city = c.city
JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS customer_id, customer_type, gender
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY customer_type, gender ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE TRUE
) m
WHERE k = 1) cu ON cu.customer_type = c.customer_type AND cu.gender IS NOT DISTINCT FROM c.gender
JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS product_id, product_line, unit_price
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY product_line ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE TRUE
) m
WHERE k = 1) p ON p.product_line = c.product_line
JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS date_id, full_date, day, month, year, weekday
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY full_date ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE TRUE
) m
WHERE k = 1) d ON d.full_date = c.full_date
JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS time_id, "time", hour, minute, CASE WHEN hour < 12 THEN 'AM' ELSE 'PM' END AS am_pm, CASE WHEN hour BETWEEN 6 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon' WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_bucket
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY "time" ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE "time" IS NOT NULL AND strpos("time", '.') = 0
) m
WHERE k = 1) t ON t."time" = c."time"
JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS payment_id, payment_method
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY payment_method ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE TRUE
) m
WHERE k = 1) pm ON pm.payment_method = c.payment_method) f JOIN (SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_path, line_no) AS INTEGER) AS date_id, full_date, day, month, year, weekday
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY full_date ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.invoice_id,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.customer_type, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_type,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.gender, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS gender,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(r.payment, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payment_method,
         r.unit_price, r."date" AS full_date, CAST(day(r."date") AS INTEGER) AS day, CAST(month(r."date") AS INTEGER) AS month,
         CAST(year(r."date") AS INTEGER) AS year, dayname(r."date") AS weekday,
         CAST(substr(r."time", 1, 2) AS INTEGER) AS hour, CAST(substr(r."time", 4, 2) AS INTEGER) AS minute, r."time", r.quantity, r.tax_5_percent AS tax, r.sales AS total,
         r.cogs, r.gross_income, r.gross_margin_percentage, r.rating
  FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) w
  WHERE TRUE
) m
WHERE k = 1) d ON f.date_id = d.date_id
      GROUP BY d.full_date) s
