-- Sales by branch and city, branch subtotals and a grand total.
SELECT CAST(2 - GROUPING(b.branch_name) - GROUPING(b.city) AS INTEGER) AS level, b.branch_name, b.city,
       COUNT(*) AS invoices, SUM(f.total) AS total_sales
FROM prior_sales_fact f JOIN prior_branch_dim b ON f.branch_id = b.branch_id
GROUP BY ROLLUP (b.branch_name, b.city)
