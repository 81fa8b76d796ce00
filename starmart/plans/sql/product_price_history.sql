-- Per product line: first price in feed order, lowest, highest, distinct prices, rows.
SELECT product_line,
       MAX(CASE WHEN k = 1 THEN unit_price END) AS first_price,
       MIN(unit_price) AS min_price, MAX(unit_price) AS max_price,
       COUNT(DISTINCT unit_price) AS prices, COUNT(*) AS "rows"
FROM (SELECT s0.*, row_number() OVER (PARTITION BY product_line ORDER BY arrived_at, file_path, line_no) AS k
FROM (SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(r.product_line, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_line, r.unit_price, f.arrived_at, r.file_path, r.line_no
      FROM raw_typed_landing r JOIN feed_files f ON f.file_path = r.file_path) s0
) s
GROUP BY product_line
