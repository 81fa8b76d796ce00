-- Occurrences of each null token, or of a missing field, per raw field.
SELECT column_name, token, COUNT(*) AS n
FROM pos_rows UNPIVOT INCLUDE NULLS (token FOR column_name IN (
  invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
  tax_5_percent, sales, "date", "time", payment, cogs, gross_margin_percentage, gross_income, rating))
WHERE token IS NULL OR token IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')
GROUP BY column_name, token
