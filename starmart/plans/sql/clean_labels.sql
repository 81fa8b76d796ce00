-- Every raw spelling of the six label fields with its cleaned form and row count.
SELECT column_name, raw_value, regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_value, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS clean_value, COUNT(*) AS "rows"
FROM (SELECT branch, city, customer_type, gender, product_line, payment FROM raw_typed_landing)
     UNPIVOT (raw_value FOR column_name IN (branch, city, customer_type, gender, product_line, payment))
GROUP BY column_name, raw_value
