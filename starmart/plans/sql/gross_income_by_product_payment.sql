-- Invoices, gross income and cost of goods per product line and payment method.
SELECT p.product_line, m.payment_method, COUNT(*) AS invoices, SUM(f.gross_income) AS gross_income, SUM(f.cogs) AS cogs
FROM prior_sales_fact f
JOIN prior_product_dim p ON f.product_id = p.product_id
JOIN prior_payment_dim m ON f.payment_id = m.payment_id
GROUP BY p.product_line, m.payment_method
