-- Branch names in more than one city, with the sorted cities.
SELECT branch_name, COUNT(*) AS cities, string_agg(city, '; ' ORDER BY city) AS city_list
FROM (SELECT DISTINCT regexp_replace(array_to_string(list_transform(regexp_extract_all(branch, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS branch_name, regexp_replace(array_to_string(list_transform(regexp_extract_all(city, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ''), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS city FROM raw_typed_landing) m
WHERE branch_name IS NOT NULL AND city IS NOT NULL
GROUP BY branch_name HAVING COUNT(*) >= 2
