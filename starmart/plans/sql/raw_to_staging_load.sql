-- Row counts of the seven staging tables.
SELECT 'stg_branch' AS table_name, COUNT(*) AS row_count FROM stg_branch
UNION ALL
SELECT 'stg_customer' AS table_name, COUNT(*) AS row_count FROM stg_customer
UNION ALL
SELECT 'stg_date' AS table_name, COUNT(*) AS row_count FROM stg_date
UNION ALL
SELECT 'stg_time' AS table_name, COUNT(*) AS row_count FROM stg_time
UNION ALL
SELECT 'stg_payment' AS table_name, COUNT(*) AS row_count FROM stg_payment
UNION ALL
SELECT 'stg_sales' AS table_name, COUNT(*) AS row_count FROM stg_sales
UNION ALL
SELECT 'stg_product' AS table_name, COUNT(*) AS row_count FROM stg_product
