-- Row counts of one load onto the prior warehouse, step by step.
SELECT 'files_listed' AS step, COUNT(*) AS count FROM feed_files
UNION ALL SELECT 'files_eligible', COUNT(*) FROM feed_files WHERE folder = 'incoming' AND suffix(file_name, '.csv')
UNION ALL SELECT 'files_rejected', COUNT(*) FROM landing_quarantine
UNION ALL SELECT 'raw_rows', COUNT(*) FROM raw_typed_landing
UNION ALL SELECT 'stg_time_rows', COUNT(*) FROM stg_time
UNION ALL SELECT 'candidate_rows', COUNT(*) FROM _candidate_rows
UNION ALL SELECT 'fact_before', COUNT(*) FROM prior_sales_fact
UNION ALL SELECT 'fact_inserted', COUNT(*) FROM fact_insert_new
UNION ALL SELECT 'fact_after', (SELECT COUNT(*) FROM prior_sales_fact) + (SELECT COUNT(*) FROM fact_insert_new)
UNION ALL SELECT 'invoices_dropped', COUNT(*) FROM (
  SELECT invoice_id FROM raw_typed_landing WHERE invoice_id IS NOT NULL
  EXCEPT SELECT invoice_id FROM _candidate_rows) d
