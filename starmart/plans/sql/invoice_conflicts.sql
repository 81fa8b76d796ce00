-- Invoice ids landed in several versions, or already in the warehouse.
SELECT r.invoice_id, COUNT(*) AS "rows",
       COUNT(DISTINCT (branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5_percent, sales,
                       "date", "time", payment, cogs, gross_margin_percentage, gross_income, rating)) AS versions,
       COUNT(DISTINCT file_path) AS files,
       bool_or(p.invoice_id IS NOT NULL) AS in_prior
FROM raw_typed_landing r LEFT JOIN (SELECT DISTINCT invoice_id FROM prior_sales_fact) p ON p.invoice_id = r.invoice_id
WHERE r.invoice_id IS NOT NULL
GROUP BY r.invoice_id
HAVING COUNT(DISTINCT (branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5_percent, sales,
                       "date", "time", payment, cogs, gross_margin_percentage, gross_income, rating)) > 1
    OR bool_or(p.invoice_id IS NOT NULL)
