-- The five dashboard reports as (report, rn, label, value).
SELECT 'sales_by_branch' AS report, rn, branch_name AS label, CAST(total_sales AS DOUBLE) AS value FROM sales_by_branch
UNION ALL SELECT 'rating_by_customer_type', CAST(NULL AS INTEGER), customer_type, avg_rating FROM rating_by_customer_type
UNION ALL SELECT 'top_product_lines', rn, product_line, CAST(total_sales AS DOUBLE) FROM top_product_lines
UNION ALL SELECT 'payment_popularity', rn, payment_method, CAST(num_transactions AS DOUBLE) FROM payment_popularity
UNION ALL SELECT 'daily_sales_trend', rn, strftime(full_date, '%Y-%m-%d'), CAST(total_sales AS DOUBLE) FROM daily_sales_trend
