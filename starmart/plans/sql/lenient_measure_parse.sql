-- Per numeric field of every delivered line: parsed, missing, unparseable, parsed sum.
SELECT 'unit_price' AS column_name,
       COUNT(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE unit_price IS NULL OR unit_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN unit_price NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'quantity' AS column_name,
       COUNT(*) FILTER (WHERE quantity IS NOT NULL AND quantity NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE quantity IS NULL OR quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE quantity IS NOT NULL AND quantity NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN quantity NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'tax_5_percent' AS column_name,
       COUNT(*) FILTER (WHERE tax_5_percent IS NOT NULL AND tax_5_percent NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(tax_5_percent, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE tax_5_percent IS NULL OR tax_5_percent IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE tax_5_percent IS NOT NULL AND tax_5_percent NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(tax_5_percent, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN tax_5_percent NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(tax_5_percent, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(tax_5_percent AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'sales' AS column_name,
       COUNT(*) FILTER (WHERE sales IS NOT NULL AND sales NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(sales, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE sales IS NULL OR sales IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE sales IS NOT NULL AND sales NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(sales, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN sales NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(sales, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'cogs' AS column_name,
       COUNT(*) FILTER (WHERE cogs IS NOT NULL AND cogs NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(cogs, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE cogs IS NULL OR cogs IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE cogs IS NOT NULL AND cogs NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(cogs, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN cogs NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(cogs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cogs AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'gross_margin_percentage' AS column_name,
       COUNT(*) FILTER (WHERE gross_margin_percentage IS NOT NULL AND gross_margin_percentage NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(gross_margin_percentage, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE gross_margin_percentage IS NULL OR gross_margin_percentage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE gross_margin_percentage IS NOT NULL AND gross_margin_percentage NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(gross_margin_percentage, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN gross_margin_percentage NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(gross_margin_percentage, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_margin_percentage AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'gross_income' AS column_name,
       COUNT(*) FILTER (WHERE gross_income IS NOT NULL AND gross_income NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(gross_income, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE gross_income IS NULL OR gross_income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE gross_income IS NOT NULL AND gross_income NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(gross_income, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN gross_income NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(gross_income, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_income AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
UNION ALL
SELECT 'rating' AS column_name,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
       COUNT(*) FILTER (WHERE rating IS NULL OR rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')) AS missing,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND NOT regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')) AS failed,
       CAST(SUM(CASE WHEN rating NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') AND regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rating AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS parsed_sum
FROM pos_rows
