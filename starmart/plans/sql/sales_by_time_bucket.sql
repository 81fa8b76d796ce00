-- Invoices, sales and mean quantity per part of day.
SELECT t.time_bucket, COUNT(*) AS invoices, SUM(f.total) AS total_sales, CAST(AVG(f.quantity) AS DOUBLE) AS avg_quantity
FROM prior_sales_fact f JOIN prior_time_dim t ON f.time_id = t.time_id
GROUP BY t.time_bucket
