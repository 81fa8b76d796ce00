-- Fact rows whose dimension id has no row in its dimension.
SELECT f.invoice_id, 'branch_id' AS column_name, f.branch_id AS id FROM prior_sales_fact f WHERE f.branch_id IS NOT NULL AND f.branch_id NOT IN (SELECT branch_id FROM prior_branch_dim WHERE branch_id IS NOT NULL)
UNION ALL
SELECT f.invoice_id, 'customer_id' AS column_name, f.customer_id AS id FROM prior_sales_fact f WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM prior_customer_dim WHERE customer_id IS NOT NULL)
UNION ALL
SELECT f.invoice_id, 'product_id' AS column_name, f.product_id AS id FROM prior_sales_fact f WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM prior_product_dim WHERE product_id IS NOT NULL)
UNION ALL
SELECT f.invoice_id, 'date_id' AS column_name, f.date_id AS id FROM prior_sales_fact f WHERE f.date_id IS NOT NULL AND f.date_id NOT IN (SELECT date_id FROM prior_date_dim WHERE date_id IS NOT NULL)
UNION ALL
SELECT f.invoice_id, 'time_id' AS column_name, f.time_id AS id FROM prior_sales_fact f WHERE f.time_id IS NOT NULL AND f.time_id NOT IN (SELECT time_id FROM prior_time_dim WHERE time_id IS NOT NULL)
UNION ALL
SELECT f.invoice_id, 'payment_id' AS column_name, f.payment_id AS id FROM prior_sales_fact f WHERE f.payment_id IS NOT NULL AND f.payment_id NOT IN (SELECT payment_id FROM prior_payment_dim WHERE payment_id IS NOT NULL)
