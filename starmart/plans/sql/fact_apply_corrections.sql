-- Invoices whose last delivered version the prior fact lacks or holds with other values.
SELECT CASE WHEN o.invoice_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action, o.total AS total_before, n.*
FROM (
  SELECT c.invoice_id, b.member_id AS branch_id, cu.member_id AS customer_id, p.member_id AS product_id,
         d.member_id AS date_id, t.member_id AS time_id, pm.member_id AS payment_id,
         c.quantity, c.tax, c.total, c.cogs, c.gross_income, c.gross_margin_percentage, c.rating
  FROM (SELECT w.*, row_number() OVER (PARTITION BY invoice_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS k
        FROM _candidate_rows w) c
  JOIN _members b ON b.dimension = 'branch' AND b.member_key = c.branch_name || '|' || c.city
  JOIN _members cu ON cu.dimension = 'customer' AND cu.member_key = c.customer_type || '|' || COALESCE(c.gender, '\N')
  JOIN _members p ON p.dimension = 'product' AND p.member_key = c.product_line
  JOIN _members d ON d.dimension = 'date' AND d.member_key = strftime(c.full_date, '%Y-%m-%d')
  JOIN _members t ON t.dimension = 'time' AND t.member_key = c."time"
  JOIN _members pm ON pm.dimension = 'payment' AND pm.member_key = c.payment_method
  WHERE c.k = 1) n
LEFT JOIN prior_sales_fact o ON o.invoice_id = n.invoice_id
WHERE o.invoice_id IS NULL
   OR (o.branch_id, o.customer_id, o.product_id, o.date_id, o.time_id, o.payment_id) IS DISTINCT FROM
      (n.branch_id, n.customer_id, n.product_id, n.date_id, n.time_id, n.payment_id)
   OR o.quantity IS DISTINCT FROM n.quantity OR o.tax IS DISTINCT FROM n.tax OR o.total IS DISTINCT FROM n.total
   OR o.cogs IS DISTINCT FROM n.cogs OR o.gross_income IS DISTINCT FROM n.gross_income
   OR o.gross_margin_percentage IS DISTINCT FROM n.gross_margin_percentage OR o.rating IS DISTINCT FROM n.rating
