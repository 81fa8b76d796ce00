-- Per landed file: invoices it wins, those no other file could supply, and the change in sales without it.
SELECT l.file_path, COUNT(w.invoice_id) AS won, COUNT(w.invoice_id) FILTER (WHERE w.other IS NULL) AS lost,
       COUNT(w.other) AS replaced,
       CAST(COALESCE(SUM(COALESCE(w.other_total, 0) - COALESCE(w.total, 0)), 0) AS DECIMAL(38, 10)) AS sales_change
FROM (SELECT DISTINCT file_path FROM raw_typed_landing) l
LEFT JOIN (
  SELECT a.invoice_id, a.file_path, a.total,
         arg_min(b.file_path, (b.arrived_at, b.file_path, b.line_no)) AS other,
         arg_min(CAST(COALESCE(b.total, 0) AS DECIMAL(28, 10)), (b.arrived_at, b.file_path, b.line_no)) FILTER (WHERE b.file_path IS NOT NULL) AS other_total
  FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY invoice_id ORDER BY arrived_at, file_path, line_no) AS k
                       FROM _candidate_rows c) x
        WHERE k = 1 AND invoice_id NOT IN (SELECT invoice_id FROM prior_sales_fact)) a
  LEFT JOIN _candidate_rows b ON b.invoice_id = a.invoice_id AND b.file_path <> a.file_path
  GROUP BY a.invoice_id, a.file_path, a.total) w ON w.file_path = l.file_path
GROUP BY l.file_path
