-- Invoices and sales per weekday, Monday = 1.
SELECT CAST(CASE d.weekday WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4
            WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END AS INTEGER) AS rn,
       d.weekday, COUNT(*) AS invoices, SUM(f.total) AS total_sales
FROM prior_sales_fact f JOIN prior_date_dim d ON f.date_id = d.date_id
GROUP BY d.weekday
