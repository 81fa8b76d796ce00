-- Per raw spelling: the month and file it first came in, and whether its cleaned label came before it.
SELECT column_name, raw_value, clean_value, date_trunc('month', CAST(timezone('UTC', arrived_at) AS DATE))::DATE AS first_month,
       file_path AS first_file, row_number() OVER (PARTITION BY column_name, clean_value ORDER BY arrived_at, file_path, line_no) > 1 AS known_label
FROM (
  SELECT u.*, c.clean_value, row_number() OVER (PARTITION BY u.column_name, u.raw_value ORDER BY arrived_at, file_path, line_no) AS k
  FROM (SELECT * FROM (SELECT r.file_path, r.line_no, f.arrived_at, r.branch, r.city, r.customer_type, r.gender, r.product_line, r.payment
                       FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path)
        UNPIVOT (raw_value FOR column_name IN (branch, city, customer_type, gender, product_line, payment))) u
  JOIN clean_labels c ON c.column_name = u.column_name AND c.raw_value = u.raw_value) x
WHERE k = 1
