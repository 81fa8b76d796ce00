-- Every fact row with its dimension labels.
SELECT f.invoice_id, b.branch_name, b.city, c.customer_type, c.gender, p.product_line, d.full_date, t."time",
       t.time_bucket, m.payment_method, f.quantity, f.total, f.rating
FROM prior_sales_fact f
JOIN prior_branch_dim b ON f.branch_id = b.branch_id
JOIN prior_customer_dim c ON f.customer_id = c.customer_id
JOIN prior_product_dim p ON f.product_id = p.product_id
JOIN prior_date_dim d ON f.date_id = d.date_id
JOIN prior_time_dim t ON f.time_id = t.time_id
JOIN prior_payment_dim m ON f.payment_id = m.payment_id
