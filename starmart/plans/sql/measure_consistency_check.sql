-- Landed lines whose measures disagree, once per line and test.
SELECT DISTINCT file_path, line_no, test, invoice_id FROM (
  SELECT file_path, line_no, invoice_id, 'cogs' AS test FROM raw_typed_landing WHERE abs(cogs - unit_price * quantity) > 0.01
  UNION ALL SELECT file_path, line_no, invoice_id, 'tax' FROM raw_typed_landing WHERE abs(tax_5_percent - 0.05 * cogs) > 0.01
  UNION ALL SELECT file_path, line_no, invoice_id, 'total' FROM raw_typed_landing WHERE abs(sales - (cogs + tax_5_percent)) > 0.01
  UNION ALL SELECT file_path, line_no, invoice_id, 'income' FROM raw_typed_landing WHERE abs(gross_income - tax_5_percent) > 0.01
) t
