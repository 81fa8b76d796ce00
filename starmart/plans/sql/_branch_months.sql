-- Sales per branch and calendar month after the load.
SELECT f.branch_id, CAST(date_trunc('month', d.full_date) AS DATE) AS month, SUM(f.total) AS sales
FROM staging_to_warehouse_load f
JOIN (SELECT date_id, full_date FROM prior_date_dim
      UNION ALL
      SELECT member_id, CAST(member_key AS DATE) FROM dimension_extend WHERE dimension = 'date' AND member_key <> '\N') d ON d.date_id = f.date_id
WHERE d.full_date IS NOT NULL
GROUP BY 1, 2
