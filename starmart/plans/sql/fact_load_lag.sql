-- Per inserted invoice: the file of its first candidate, and the days from the sale to that file's arrival.
SELECT invoice_id, file_path, full_date AS sale_date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
       CAST(CAST(timezone('UTC', arrived_at) AS DATE) - full_date AS INTEGER) AS lag_days
FROM (SELECT w.*, row_number() OVER (PARTITION BY invoice_id ORDER BY arrived_at, file_path, line_no) AS k
      FROM _candidate_rows w) x
WHERE k = 1 AND invoice_id NOT IN (SELECT invoice_id FROM prior_sales_fact)
