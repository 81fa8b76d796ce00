-- The whole fact after loading the feed onto the prior warehouse.
SELECT invoice_id, branch_id, customer_id, product_id, date_id, time_id, payment_id, quantity, tax, total, cogs,
       gross_income, gross_margin_percentage, rating FROM prior_sales_fact
UNION ALL SELECT * FROM fact_insert_new
