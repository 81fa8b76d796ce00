-- Landed rows that can enter the fact.
SELECT * FROM _feed_rows
WHERE invoice_id IS NOT NULL AND branch_name IS NOT NULL AND city IS NOT NULL AND customer_type IS NOT NULL
  AND product_line IS NOT NULL AND full_date IS NOT NULL AND "time" IS NOT NULL AND strpos("time", '.') = 0
  AND payment_method IS NOT NULL
