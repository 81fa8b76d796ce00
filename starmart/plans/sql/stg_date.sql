-- Calendar attributes of every landed row; rows without a date kept.
SELECT file_path, line_no, invoice_id, "date" AS full_date, CAST(day("date") AS INTEGER) AS day, CAST(month("date") AS INTEGER) AS month, CAST(year("date") AS INTEGER) AS year, dayname("date") AS weekday FROM raw_typed_landing
