-- For each month of arrival, the fact with every invoice's last version by then, summed per month of sale.
SELECT as_of_month, sale_month, COUNT(*) AS invoices, CAST(SUM(total) AS DECIMAL(38, 10)) AS sales
FROM (
  SELECT s.as_of_month, CAST(date_trunc('month', d.full_date) AS DATE) AS sale_month, f.total
  FROM _arrival_months s CROSS JOIN prior_sales_fact f JOIN prior_date_dim d ON d.date_id = f.date_id
  WHERE d.full_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM _candidate_rows c
    WHERE c.invoice_id = f.invoice_id AND date_trunc('month', timezone('UTC', c.arrived_at)) <= s.as_of_month)
  UNION ALL
  SELECT as_of_month, CAST(date_trunc('month', full_date) AS DATE), total
  FROM (SELECT s.as_of_month, c.full_date, c.total, row_number() OVER (
          PARTITION BY s.as_of_month, c.invoice_id ORDER BY c.arrived_at DESC, c.file_path DESC, c.line_no DESC) AS k
        FROM _arrival_months s JOIN _candidate_rows c ON date_trunc('month', timezone('UTC', c.arrived_at)) <= s.as_of_month) v
  WHERE k = 1) x
GROUP BY as_of_month, sale_month
