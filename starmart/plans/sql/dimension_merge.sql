-- Label members that fold to the key of a member with a lower id, and the fact rows that used them.
SELECT m.dimension, m.member_id, m.kept_id, COUNT(f.invoice_id) AS fact_rows
FROM (
  SELECT * FROM (
    SELECT dimension, member_id, MIN(member_id) OVER (PARTITION BY dimension, folded) AS kept_id FROM (
      SELECT dimension, member_id, list_transform(parts, lambda x: CASE WHEN regexp_replace(lower(x), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') IN ('none', '\n') THEN NULL
             ELSE regexp_replace(lower(x), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') END) AS folded
      FROM (
        SELECT 'branch' AS dimension, branch_id AS member_id, [branch_name, city] AS parts FROM prior_branch_dim
        UNION ALL SELECT 'customer', customer_id, [customer_type, gender] FROM prior_customer_dim
        UNION ALL SELECT 'product', product_id, [product_line] FROM prior_product_dim
        UNION ALL SELECT 'payment', payment_id, [payment_method] FROM prior_payment_dim
        UNION ALL SELECT dimension, member_id, string_split(member_key, '|') FROM dimension_extend
                  WHERE dimension IN ('branch', 'customer', 'product', 'payment')
      ) k) g) h
  WHERE member_id <> kept_id) m
LEFT JOIN staging_to_warehouse_load f ON m.member_id =
  CASE m.dimension WHEN 'branch' THEN f.branch_id WHEN 'customer' THEN f.customer_id WHEN 'product' THEN f.product_id ELSE f.payment_id END
GROUP BY m.dimension, m.member_id, m.kept_id
