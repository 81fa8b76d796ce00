-- Sales per month and a year earlier over branches with sales rows in both, after the load.
SELECT a.month, COUNT(*) AS branches, CAST(COALESCE(SUM(a.sales), 0) AS DECIMAL(38, 10)) AS sales,
       CAST(COALESCE(SUM(b.sales), 0) AS DECIMAL(38, 10)) AS sales_year_before,
       CASE WHEN COALESCE(SUM(b.sales), 0) <> 0 THEN CAST(COALESCE(SUM(a.sales), 0) AS DOUBLE) / CAST(SUM(b.sales) AS DOUBLE) END AS ratio
FROM _branch_months a
JOIN _branch_months b ON b.branch_id = a.branch_id AND b.month = CAST(a.month - INTERVAL 1 YEAR AS DATE)
GROUP BY a.month
