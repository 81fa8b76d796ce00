-- Monthly invoices, sales and gross income per branch and city.
SELECT b.branch_name, b.city, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       COUNT(*) AS invoices, SUM(f.total) AS total_sales, SUM(f.gross_income) AS gross_income
FROM prior_sales_fact f
JOIN prior_branch_dim b ON f.branch_id = b.branch_id
JOIN prior_date_dim d ON f.date_id = d.date_id
GROUP BY b.branch_name, b.city, d.year, d.month
