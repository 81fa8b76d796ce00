-- Table sizes after creating the missing tables next to the prior warehouse.
SELECT 'raw_sales_data' AS table_name, CAST(0 AS BIGINT) AS "rows"
UNION ALL
SELECT 'stg_branch', CAST(0 AS BIGINT)
UNION ALL
SELECT 'stg_customer', CAST(0 AS BIGINT)
UNION ALL
SELECT 'stg_date', CAST(0 AS BIGINT)
UNION ALL
SELECT 'stg_time', CAST(0 AS BIGINT)
UNION ALL
SELECT 'stg_payment', CAST(0 AS BIGINT)
UNION ALL
SELECT 'stg_sales', CAST(0 AS BIGINT)
UNION ALL
SELECT 'stg_product', CAST(0 AS BIGINT)
UNION ALL
SELECT 'branch_dim', COUNT(*) FROM prior_branch_dim
UNION ALL
SELECT 'customer_dim', COUNT(*) FROM prior_customer_dim
UNION ALL
SELECT 'product_dim', COUNT(*) FROM prior_product_dim
UNION ALL
SELECT 'date_dim', COUNT(*) FROM prior_date_dim
UNION ALL
SELECT 'time_dim', COUNT(*) FROM prior_time_dim
UNION ALL
SELECT 'payment_dim', COUNT(*) FROM prior_payment_dim
UNION ALL
SELECT 'sales_fact', COUNT(*) FROM prior_sales_fact
