-- Rated invoices and mean rating per branch name and gender.
SELECT b.branch_name, c.gender, COUNT(f.rating) AS rated, CAST(AVG(f.rating) AS DOUBLE) AS avg_rating
FROM prior_sales_fact f
JOIN prior_branch_dim b ON f.branch_id = b.branch_id
JOIN prior_customer_dim c ON f.customer_id = c.customer_id
GROUP BY b.branch_name, c.gender
