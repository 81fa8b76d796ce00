-- Every delivered file, whether landing reads it, why not, and its line count.
SELECT f.file_path,
       (f.folder = 'incoming' AND suffix(f.file_name, '.csv')) AS eligible,
       CASE WHEN f.folder <> 'incoming' THEN 'subfolder' WHEN NOT suffix(f.file_name, '.csv') THEN 'extension' END AS reason,
       COALESCE(n.lines, 0) AS lines
FROM feed_files f
LEFT JOIN (SELECT file_path, COUNT(*) AS lines FROM pos_rows GROUP BY file_path) n ON n.file_path = f.file_path
