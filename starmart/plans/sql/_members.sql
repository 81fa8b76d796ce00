-- Members of the extended dimensions; the lowest id where several share a key.
SELECT dimension, MIN(member_id) AS member_id, member_key FROM (
  SELECT 'branch' AS dimension, branch_id AS member_id, COALESCE(branch_name, '\N') || '|' || COALESCE(city, '\N') AS member_key FROM prior_branch_dim
  UNION ALL SELECT 'customer', customer_id, COALESCE(customer_type, '\N') || '|' || COALESCE(gender, '\N') FROM prior_customer_dim
  UNION ALL SELECT 'product', product_id, COALESCE(product_line, '\N') FROM prior_product_dim
  UNION ALL SELECT 'date', date_id, COALESCE(strftime(full_date, '%Y-%m-%d'), '\N') FROM prior_date_dim
  UNION ALL SELECT 'time', time_id, COALESCE("time", '\N') FROM prior_time_dim
  UNION ALL SELECT 'payment', payment_id, COALESCE(payment_method, '\N') FROM prior_payment_dim
  UNION ALL SELECT dimension, member_id, member_key FROM dimension_extend
) m GROUP BY dimension, member_key
