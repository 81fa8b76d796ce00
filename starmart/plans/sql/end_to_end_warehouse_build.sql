-- Row counts of the fifteen tables after a load into empty storage.
SELECT 'raw_sales_data' AS table_name, COUNT(*) AS row_count FROM raw_typed_landing
UNION ALL
SELECT 'stg_branch', COUNT(*) FROM stg_branch
UNION ALL
SELECT 'stg_customer', COUNT(*) FROM stg_customer
UNION ALL
SELECT 'stg_date', COUNT(*) FROM stg_date
UNION ALL
SELECT 'stg_time', COUNT(*) FROM stg_time
UNION ALL
SELECT 'stg_payment', COUNT(*) FROM stg_payment
UNION ALL
SELECT 'stg_sales', COUNT(*) FROM stg_sales
UNION ALL
SELECT 'stg_product', COUNT(*) FROM stg_product
UNION ALL
SELECT 'branch_dim', COUNT(*) FROM dim_branch
UNION ALL
SELECT 'customer_dim', COUNT(*) FROM dim_customer
UNION ALL
SELECT 'product_dim', COUNT(*) FROM dim_product
UNION ALL
SELECT 'date_dim', COUNT(*) FROM dim_date
UNION ALL
SELECT 'time_dim', COUNT(*) FROM dim_time
UNION ALL
SELECT 'payment_dim', COUNT(*) FROM dim_payment
UNION ALL
SELECT 'sales_fact', COUNT(*) FROM fact_sales_build
