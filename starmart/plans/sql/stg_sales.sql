-- Landed measures with tax and total under their warehouse names.
SELECT file_path, line_no, invoice_id, quantity, sales, cogs, gross_income, gross_margin_percentage, tax_5_percent AS tax, sales AS total FROM raw_typed_landing
