-- Values of eligible files longer than the declared widths.
SELECT column_name, value, CAST(width AS INTEGER) AS width, CAST(length(rtrim(value)) AS INTEGER) AS length, COUNT(*) AS "rows"
FROM (SELECT 'invoice_id' AS column_name, CASE WHEN p.invoice_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.invoice_id END AS value, 15 AS width FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv') UNION ALL SELECT 'branch', regexp_replace(array_to_string(list_transform(regexp_extract_all(CASE WHEN p.branch IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.branch END, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 50 FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv') UNION ALL SELECT 'city', regexp_replace(array_to_string(list_transform(regexp_extract_all(CASE WHEN p.city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.city END, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 50 FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv') UNION ALL SELECT 'customer_type', regexp_replace(array_to_string(list_transform(regexp_extract_all(CASE WHEN p.customer_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.customer_type END, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 20 FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv') UNION ALL SELECT 'gender', regexp_replace(array_to_string(list_transform(regexp_extract_all(CASE WHEN p.gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.gender END, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 10 FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv') UNION ALL SELECT 'product_line', regexp_replace(array_to_string(list_transform(regexp_extract_all(CASE WHEN p.product_line IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.product_line END, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 100 FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv') UNION ALL SELECT 'payment', regexp_replace(array_to_string(list_transform(regexp_extract_all(CASE WHEN p.payment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.payment END, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 20 FROM pos_rows p JOIN feed_files f ON f.file_path = p.file_path WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv')) v
WHERE length(rtrim(value)) > width
GROUP BY column_name, value, width
