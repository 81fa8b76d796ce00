-- Lines whose 18 text fields equal those of the previous line of the same file.
WITH l AS (SELECT DISTINCT ON (file_path, line_no) * FROM pos_rows)
SELECT c.file_path, c.line_no, p.line_no AS repeat_of, c.invoice_id
FROM l c JOIN l p ON p.file_path = c.file_path AND p.line_no = c.line_no - 1
WHERE c.invoice_id IS NOT DISTINCT FROM p.invoice_id AND c.branch IS NOT DISTINCT FROM p.branch
  AND c.city IS NOT DISTINCT FROM p.city AND c.customer_type IS NOT DISTINCT FROM p.customer_type
  AND c.gender IS NOT DISTINCT FROM p.gender AND c.product_line IS NOT DISTINCT FROM p.product_line
  AND c.unit_price IS NOT DISTINCT FROM p.unit_price AND c.quantity IS NOT DISTINCT FROM p.quantity
  AND c.tax_5_percent IS NOT DISTINCT FROM p.tax_5_percent AND c.sales IS NOT DISTINCT FROM p.sales
  AND c."date" IS NOT DISTINCT FROM p."date" AND c."time" IS NOT DISTINCT FROM p."time"
  AND c.payment IS NOT DISTINCT FROM p.payment AND c.cogs IS NOT DISTINCT FROM p.cogs
  AND c.gross_margin_percentage IS NOT DISTINCT FROM p.gross_margin_percentage
  AND c.gross_income IS NOT DISTINCT FROM p.gross_income AND c.rating IS NOT DISTINCT FROM p.rating
  AND c.extra_field IS NOT DISTINCT FROM p.extra_field
