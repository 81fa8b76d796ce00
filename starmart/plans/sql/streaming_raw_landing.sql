-- Each landed line once.
SELECT DISTINCT ON (file_path, line_no) * FROM raw_typed_landing
