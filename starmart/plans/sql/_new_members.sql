-- Members of the feed each prior dimension lacks, with their ids and first position.
SELECT 'branch' AS dimension,
       CAST((SELECT COALESCE(MAX(branch_id), 0) FROM prior_branch_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER) AS member_id,
       COALESCE(CAST(n.branch_name AS VARCHAR), '\N') || '|' || COALESCE(CAST(n.city AS VARCHAR), '\N') AS member_key, n.arrived_at, n.file_path, n.line_no
FROM (SELECT branch_name, city, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY branch_name, city ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
WHERE NOT EXISTS (SELECT 1 FROM prior_branch_dim p WHERE p.branch_name IS NOT DISTINCT FROM n.branch_name AND p.city IS NOT DISTINCT FROM n.city)
UNION ALL
SELECT 'customer' AS dimension,
       CAST((SELECT COALESCE(MAX(customer_id), 0) FROM prior_customer_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER) AS member_id,
       COALESCE(CAST(n.customer_type AS VARCHAR), '\N') || '|' || COALESCE(CAST(n.gender AS VARCHAR), '\N') AS member_key, n.arrived_at, n.file_path, n.line_no
FROM (SELECT customer_type, gender, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY customer_type, gender ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
WHERE NOT EXISTS (SELECT 1 FROM prior_customer_dim p WHERE p.customer_type IS NOT DISTINCT FROM n.customer_type AND p.gender IS NOT DISTINCT FROM n.gender)
UNION ALL
SELECT 'product' AS dimension,
       CAST((SELECT COALESCE(MAX(product_id), 0) FROM prior_product_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER) AS member_id,
       COALESCE(CAST(n.product_line AS VARCHAR), '\N') AS member_key, n.arrived_at, n.file_path, n.line_no
FROM (SELECT product_line, unit_price, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY product_line ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
WHERE NOT EXISTS (SELECT 1 FROM prior_product_dim p WHERE p.product_line IS NOT DISTINCT FROM n.product_line)
UNION ALL
SELECT 'date' AS dimension,
       CAST((SELECT COALESCE(MAX(date_id), 0) FROM prior_date_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER) AS member_id,
       COALESCE(strftime(n.full_date, '%Y-%m-%d'), '\N') AS member_key, n.arrived_at, n.file_path, n.line_no
FROM (SELECT full_date, day, month, year, weekday, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY full_date ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
WHERE NOT EXISTS (SELECT 1 FROM prior_date_dim p WHERE p.full_date IS NOT DISTINCT FROM n.full_date)
UNION ALL
SELECT 'time' AS dimension,
       CAST((SELECT COALESCE(MAX(time_id), 0) FROM prior_time_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER) AS member_id,
       COALESCE(CAST(n."time" AS VARCHAR), '\N') AS member_key, n.arrived_at, n.file_path, n.line_no
FROM (SELECT "time", hour, minute, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY "time" ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE "time" IS NOT NULL AND strpos("time", '.') = 0) m WHERE k = 1) n
WHERE NOT EXISTS (SELECT 1 FROM prior_time_dim p WHERE p."time" IS NOT DISTINCT FROM n."time")
UNION ALL
SELECT 'payment' AS dimension,
       CAST((SELECT COALESCE(MAX(payment_id), 0) FROM prior_payment_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER) AS member_id,
       COALESCE(CAST(n.payment_method AS VARCHAR), '\N') AS member_key, n.arrived_at, n.file_path, n.line_no
FROM (SELECT payment_method, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY payment_method ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
WHERE NOT EXISTS (SELECT 1 FROM prior_payment_dim p WHERE p.payment_method IS NOT DISTINCT FROM n.payment_method)
