-- Landed rows that cannot enter the fact, with the first missing piece (labels cleaned only as far as NULL-ness goes).
SELECT file_path, line_no, invoice_id,
       CASE WHEN invoice_id IS NULL THEN 'invoice_id' WHEN branch IS NULL THEN 'branch' WHEN city IS NULL THEN 'city'
            WHEN customer_type IS NULL THEN 'customer_type' WHEN product_line IS NULL THEN 'product_line'
            WHEN "date" IS NULL THEN 'date' WHEN "time" IS NULL OR strpos("time", '.') > 0 THEN 'time'
            WHEN payment IS NULL THEN 'payment' END AS reason
FROM raw_typed_landing
WHERE invoice_id IS NULL OR branch IS NULL OR city IS NULL OR customer_type IS NULL OR product_line IS NULL
   OR "date" IS NULL OR "time" IS NULL OR strpos("time", '.') > 0 OR payment IS NULL
