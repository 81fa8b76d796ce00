-- Every delivered line by its fate, line by line; of equal first lines of an invoice one is inserted.
SELECT file_path, fate, COUNT(*) AS "rows", CAST(SUM(sales) AS DECIMAL(38, 10)) AS sales
FROM (
  SELECT p.file_path,
         CASE WHEN f.folder = 'incoming' AND suffix(f.file_name, '.csv') THEN 'file_rejected' ELSE 'not_read' END AS fate,
         CASE WHEN regexp_full_match(p.sales, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p.sales AS DECIMAL(28, 10)) END AS sales
  FROM pos_rows p LEFT JOIN feed_files f ON f.file_path = p.file_path
  WHERE p.file_path NOT IN (SELECT file_path FROM raw_typed_landing)
  UNION ALL
  SELECT file_path,
         CASE WHEN NOT complete THEN 'incomplete'
              WHEN invoice_id IN (SELECT invoice_id FROM prior_sales_fact) THEN 'in_warehouse'
              WHEN row_number() OVER w = 1 THEN 'inserted'
              WHEN fields = first_value(fields) OVER w THEN 'repeat'
              ELSE 'changed' END,
         sales
  FROM (SELECT r.file_path, r.line_no, r.invoice_id, r.sales, f.arrived_at,
               CAST((r.branch, r.city, r.customer_type, r.gender, r.product_line, r.unit_price, r.quantity, r.tax_5_percent,
                     r.sales, r."date", r."time", r.payment, r.cogs, r.gross_margin_percentage, r.gross_income, r.rating) AS VARCHAR) AS fields,
               r.invoice_id IS NOT NULL AND r.branch IS NOT NULL AND r.city IS NOT NULL AND r.customer_type IS NOT NULL
               AND r.product_line IS NOT NULL AND r."date" IS NOT NULL AND r."time" IS NOT NULL AND strpos(r."time", '.') = 0
               AND r.payment IS NOT NULL AS complete
        FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) x
  WINDOW w AS (PARTITION BY invoice_id, complete ORDER BY arrived_at, file_path, line_no)) y
GROUP BY file_path, fate
