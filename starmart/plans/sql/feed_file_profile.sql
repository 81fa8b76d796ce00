-- Per delivered file: lines, repeats, doubled lines, invoices and sale date range.
SELECT f.file_path, COALESCE(a."rows", 0) AS "rows", COALESCE(a.distinct_lines, 0) AS distinct_lines,
       COALESCE(a.landed_twice, false) AS landed_twice, COALESCE(d.doubled_lines, 0) AS doubled_lines,
       COALESCE(i.invoices, 0) AS invoices, a.first_date, a.last_date
FROM feed_files f
LEFT JOIN (SELECT file_path, COUNT(*) AS "rows", COUNT(DISTINCT line_no) AS distinct_lines,
                  COUNT(*) > COUNT(DISTINCT line_no) AS landed_twice,
                  MIN(dt) AS first_date, MAX(dt) AS last_date
           FROM (SELECT file_path, line_no,
                   COALESCE(
                     CASE WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("date", '%m/%d/%Y') AS DATE) END,
                     CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END) AS dt
                 FROM pos_rows) p
           GROUP BY file_path) a ON a.file_path = f.file_path
LEFT JOIN (SELECT file_path, COUNT(DISTINCT invoice_id) AS invoices FROM pos_rows
           WHERE invoice_id IS NOT NULL AND invoice_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') GROUP BY file_path) i ON i.file_path = f.file_path
LEFT JOIN (SELECT file_path, COUNT(*) AS doubled_lines FROM doubled_line_report GROUP BY file_path) d ON d.file_path = f.file_path
