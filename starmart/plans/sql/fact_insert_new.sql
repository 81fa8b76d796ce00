-- Fact rows for invoices the prior fact lacks, keyed to the extended dimensions.
SELECT c.invoice_id, b.branch_id, cu.customer_id, p.product_id, d.date_id, t.time_id, pm.payment_id,
       c.quantity, c.tax, c.total, c.cogs, c.gross_income, c.gross_margin_percentage, c.rating
FROM (SELECT * FROM (
    SELECT w.*, row_number() OVER (PARTITION BY invoice_id ORDER BY arrived_at, file_path, line_no) AS k
    FROM _candidate_rows w) x WHERE k = 1) c
JOIN (SELECT branch_id, branch_name, city FROM prior_branch_dim
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(branch_id), 0) FROM prior_branch_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER), n.branch_name, n.city
  FROM (SELECT branch_name, city, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY branch_name, city ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
  WHERE NOT EXISTS (SELECT 1 FROM prior_branch_dim p WHERE p.branch_name IS NOT DISTINCT FROM n.branch_name AND p.city IS NOT DISTINCT FROM n.city)) b ON b.branch_name IS NOT DISTINCT FROM c.branch_name AND b.city IS NOT DISTINCT FROM c.city
JOIN (SELECT customer_id, customer_type, gender FROM prior_customer_dim
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(customer_id), 0) FROM prior_customer_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER), n.customer_type, n.gender
  FROM (SELECT customer_type, gender, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY customer_type, gender ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
  WHERE NOT EXISTS (SELECT 1 FROM prior_customer_dim p WHERE p.customer_type IS NOT DISTINCT FROM n.customer_type AND p.gender IS NOT DISTINCT FROM n.gender)) cu ON cu.customer_type IS NOT DISTINCT FROM c.customer_type AND cu.gender IS NOT DISTINCT FROM c.gender
JOIN (SELECT product_id, product_line FROM prior_product_dim
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(product_id), 0) FROM prior_product_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER), n.product_line
  FROM (SELECT product_line, unit_price, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY product_line ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
  WHERE NOT EXISTS (SELECT 1 FROM prior_product_dim p WHERE p.product_line IS NOT DISTINCT FROM n.product_line)) p ON p.product_line IS NOT DISTINCT FROM c.product_line
JOIN (SELECT date_id, full_date FROM prior_date_dim
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(date_id), 0) FROM prior_date_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER), n.full_date
  FROM (SELECT full_date, day, month, year, weekday, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY full_date ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
  WHERE NOT EXISTS (SELECT 1 FROM prior_date_dim p WHERE p.full_date IS NOT DISTINCT FROM n.full_date)) d ON d.full_date IS NOT DISTINCT FROM c.full_date
JOIN (SELECT time_id, "time" FROM prior_time_dim
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(time_id), 0) FROM prior_time_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER), n."time"
  FROM (SELECT "time", hour, minute, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY "time" ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE "time" IS NOT NULL AND strpos("time", '.') = 0) m WHERE k = 1) n
  WHERE NOT EXISTS (SELECT 1 FROM prior_time_dim p WHERE p."time" IS NOT DISTINCT FROM n."time")) t ON t."time" IS NOT DISTINCT FROM c."time"
JOIN (SELECT payment_id, payment_method FROM prior_payment_dim
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(payment_id), 0) FROM prior_payment_dim) + row_number() OVER (ORDER BY n.arrived_at, n.file_path, n.line_no) AS INTEGER), n.payment_method
  FROM (SELECT payment_method, arrived_at, file_path, line_no FROM (
    SELECT w.*, row_number() OVER (PARTITION BY payment_method ORDER BY arrived_at, file_path, line_no) AS k
    FROM _feed_rows w WHERE TRUE) m WHERE k = 1) n
  WHERE NOT EXISTS (SELECT 1 FROM prior_payment_dim p WHERE p.payment_method IS NOT DISTINCT FROM n.payment_method)) pm ON pm.payment_method IS NOT DISTINCT FROM c.payment_method
WHERE c.invoice_id NOT IN (SELECT invoice_id FROM prior_sales_fact)
