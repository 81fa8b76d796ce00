-- Per branch and city, the product line with the largest non-NULL sales.
SELECT branch_name, city, product_line, total_sales
FROM (SELECT *, row_number() OVER (PARTITION BY branch_name, city
                                   ORDER BY total_sales DESC, product_line ASC NULLS LAST) AS r
      FROM (SELECT b.branch_name, b.city, p.product_line, SUM(f.total) AS total_sales
            FROM prior_sales_fact f
            JOIN prior_branch_dim b ON f.branch_id = b.branch_id
            JOIN prior_product_dim p ON f.product_id = p.product_id
            GROUP BY b.branch_name, b.city, p.product_line) g
      WHERE total_sales IS NOT NULL) s
WHERE r = 1
