-- Eligible files that landing refuses, with failure counts, stated in DuckDB SQL for cross-checking.
SELECT file_path, CAST(SUM(bad_values) AS BIGINT) AS bad_values,
       MIN(CASE WHEN bad_values > 0 THEN line_no END) AS first_bad_line, COUNT(*) AS "rows"
FROM (
    SELECT c.*,
      CASE WHEN length(rtrim(c.t_invoice_id)) > 15 THEN 1 ELSE 0 END
      + CASE WHEN c."t_unit_price" IS NOT NULL AND c."unit_price" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_quantity" IS NOT NULL AND c."quantity" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_tax_5_percent" IS NOT NULL AND c."tax_5_percent" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_sales" IS NOT NULL AND c."sales" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_date" IS NOT NULL AND c."date" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_time" IS NOT NULL AND c."time" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_cogs" IS NOT NULL AND c."cogs" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_gross_margin_percentage" IS NOT NULL AND c."gross_margin_percentage" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_gross_income" IS NOT NULL AND c."gross_income" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c."t_rating" IS NOT NULL AND c."rating" IS NULL THEN 1 ELSE 0 END
      + CASE WHEN c.t_extra_field IS NOT NULL THEN 1 ELSE 0 END AS bad_values
    FROM (
      SELECT v.file_path, v.line_no,
        v."invoice_id" AS "invoice_id",
        v."branch" AS "branch",
        v."city" AS "city",
        v."customer_type" AS "customer_type",
        v."gender" AS "gender",
        v."product_line" AS "product_line",
        CASE WHEN regexp_full_match(v."unit_price", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."unit_price" AS DECIMAL(28,10)) END AS "unit_price",
        CASE WHEN regexp_full_match(v.quantity, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(TRY_CAST(v.quantity AS DECIMAL(28,10)) AS INTEGER) END AS "quantity",
        CASE WHEN regexp_full_match(v."tax_5_percent", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."tax_5_percent" AS DECIMAL(28,10)) END AS "tax_5_percent",
        CASE WHEN regexp_full_match(v."sales", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."sales" AS DECIMAL(28,10)) END AS "sales",
        COALESCE(
          CASE WHEN regexp_full_match(v."date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(v."date", '%m/%d/%Y') AS DATE) END,
          CASE WHEN regexp_full_match(v."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(v."date", '%Y-%m-%d') AS DATE) END) AS "date",
        CASE
          WHEN regexp_matches(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$')
           AND CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 1) AS INTEGER) <= 23 AND CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 2) AS INTEGER) <= 59
           AND COALESCE(CAST(NULLIF(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 4), '') AS INTEGER), 0) <= 59
          THEN printf('%02d:%02d:%02d', CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 1) AS INTEGER), CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 2) AS INTEGER),
                      COALESCE(CAST(NULLIF(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 4), '') AS INTEGER), 0))
               || CASE WHEN rtrim(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 6), '0') <> '' THEN '.' || rtrim(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$', 6), '0') ELSE '' END
          WHEN regexp_matches(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$')
           AND CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 2) AS INTEGER) <= 59
           AND COALESCE(CAST(NULLIF(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 4), '') AS INTEGER), 0) <= 59
          THEN printf('%02d:%02d:%02d',
                      CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 1) AS INTEGER) % 12 + CASE WHEN upper(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 5)) = 'PM' THEN 12 ELSE 0 END,
                      CAST(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 2) AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(v."time", '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ?([AaPp][Mm])$', 4), '') AS INTEGER), 0))
        END AS "time",
        v."payment" AS "payment",
        CASE WHEN regexp_full_match(v."cogs", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."cogs" AS DECIMAL(28,10)) END AS "cogs",
        CASE WHEN regexp_full_match(v."gross_margin_percentage", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."gross_margin_percentage" AS DECIMAL(28,10)) END AS "gross_margin_percentage",
        CASE WHEN regexp_full_match(v."gross_income", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."gross_income" AS DECIMAL(28,10)) END AS "gross_income",
        CASE WHEN regexp_full_match(v."rating", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v."rating" AS DECIMAL(28,10)) END AS "rating",
        v."invoice_id" AS "t_invoice_id",
        v."branch" AS "t_branch",
        v."city" AS "t_city",
        v."customer_type" AS "t_customer_type",
        v."gender" AS "t_gender",
        v."product_line" AS "t_product_line",
        v."unit_price" AS "t_unit_price",
        v."quantity" AS "t_quantity",
        v."tax_5_percent" AS "t_tax_5_percent",
        v."sales" AS "t_sales",
        v."date" AS "t_date",
        v."time" AS "t_time",
        v."payment" AS "t_payment",
        v."cogs" AS "t_cogs",
        v."gross_margin_percentage" AS "t_gross_margin_percentage",
        v."gross_income" AS "t_gross_income",
        v."rating" AS "t_rating",
        v."extra_field" AS "t_extra_field"
      FROM (
        SELECT p.file_path, p.line_no,
        CASE WHEN p."invoice_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."invoice_id" END AS "invoice_id",
        CASE WHEN p."branch" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."branch" END AS "branch",
        CASE WHEN p."city" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."city" END AS "city",
        CASE WHEN p."customer_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."customer_type" END AS "customer_type",
        CASE WHEN p."gender" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."gender" END AS "gender",
        CASE WHEN p."product_line" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."product_line" END AS "product_line",
        CASE WHEN p."unit_price" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."unit_price" END AS "unit_price",
        CASE WHEN p."quantity" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."quantity" END AS "quantity",
        CASE WHEN p."tax_5_percent" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."tax_5_percent" END AS "tax_5_percent",
        CASE WHEN p."sales" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."sales" END AS "sales",
        CASE WHEN p."date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."date" END AS "date",
        CASE WHEN p."time" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."time" END AS "time",
        CASE WHEN p."payment" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."payment" END AS "payment",
        CASE WHEN p."cogs" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."cogs" END AS "cogs",
        CASE WHEN p."gross_margin_percentage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."gross_margin_percentage" END AS "gross_margin_percentage",
        CASE WHEN p."gross_income" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."gross_income" END AS "gross_income",
        CASE WHEN p."rating" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p."rating" END AS "rating",
        p."extra_field" AS "extra_field"
        FROM pos_rows p
        JOIN feed_files f ON f.file_path = p.file_path
        WHERE f.folder = 'incoming' AND suffix(f.file_name, '.csv')
      ) v
    ) c
) s
GROUP BY file_path
HAVING SUM(bad_values) > 0
