-- Keys of the seven warehouse tables that are NULL or repeated.
SELECT 'sales_fact' AS table_name, invoice_id AS key_value, COUNT(*) AS occurrences FROM prior_sales_fact GROUP BY invoice_id HAVING invoice_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'branch_dim', CAST(branch_id AS VARCHAR), COUNT(*) FROM prior_branch_dim GROUP BY branch_id HAVING branch_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'customer_dim', CAST(customer_id AS VARCHAR), COUNT(*) FROM prior_customer_dim GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'product_dim', CAST(product_id AS VARCHAR), COUNT(*) FROM prior_product_dim GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'date_dim', CAST(date_id AS VARCHAR), COUNT(*) FROM prior_date_dim GROUP BY date_id HAVING date_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'time_dim', CAST(time_id AS VARCHAR), COUNT(*) FROM prior_time_dim GROUP BY time_id HAVING time_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'payment_dim', CAST(payment_id AS VARCHAR), COUNT(*) FROM prior_payment_dim GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
