-- Invoices per city and payment method, and their share of the city's invoices.
SELECT city, payment_method, invoices, CAST(invoices AS DOUBLE) / SUM(invoices) OVER (PARTITION BY city) AS share
FROM (SELECT b.city, m.payment_method, COUNT(*) AS invoices
      FROM prior_sales_fact f
      JOIN prior_branch_dim b ON f.branch_id = b.branch_id
      JOIN prior_payment_dim m ON f.payment_id = m.payment_id
      GROUP BY b.city, m.payment_method) s
