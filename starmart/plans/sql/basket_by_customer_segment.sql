-- Invoices, mean quantity and mean total per customer type and gender.
SELECT c.customer_type, c.gender, COUNT(*) AS invoices,
       CAST(AVG(f.quantity) AS DOUBLE) AS avg_quantity, CAST(AVG(f.total) AS DOUBLE) AS avg_total
FROM prior_sales_fact f JOIN prior_customer_dim c ON f.customer_id = c.customer_id
GROUP BY c.customer_type, c.gender
