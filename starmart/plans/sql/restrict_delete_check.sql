-- Dimension members that fact rows use, with how many rows use each.
SELECT 'branch' AS dimension, f.branch_id AS member_id, COUNT(*) AS fact_rows FROM prior_sales_fact f WHERE f.branch_id IN (SELECT branch_id FROM prior_branch_dim) GROUP BY f.branch_id
UNION ALL SELECT 'customer', f.customer_id, COUNT(*) FROM prior_sales_fact f WHERE f.customer_id IN (SELECT customer_id FROM prior_customer_dim) GROUP BY f.customer_id
UNION ALL SELECT 'product', f.product_id, COUNT(*) FROM prior_sales_fact f WHERE f.product_id IN (SELECT product_id FROM prior_product_dim) GROUP BY f.product_id
UNION ALL SELECT 'date', f.date_id, COUNT(*) FROM prior_sales_fact f WHERE f.date_id IN (SELECT date_id FROM prior_date_dim) GROUP BY f.date_id
UNION ALL SELECT 'time', f.time_id, COUNT(*) FROM prior_sales_fact f WHERE f.time_id IN (SELECT time_id FROM prior_time_dim) GROUP BY f.time_id
UNION ALL SELECT 'payment', f.payment_id, COUNT(*) FROM prior_sales_fact f WHERE f.payment_id IN (SELECT payment_id FROM prior_payment_dim) GROUP BY f.payment_id
