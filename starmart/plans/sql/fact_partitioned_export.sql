-- Rows and total per exported year and month.
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, COUNT(*) AS "rows", SUM(f.total) AS total_sales
FROM prior_sales_fact f JOIN prior_date_dim d ON f.date_id = d.date_id
GROUP BY d.year, d.month
