-- uses: line_records
SELECT line_id, source_file, line_no, CASE WHEN is_valid THEN 'valid' ELSE 'rejected' END AS status, reason FROM line_branches
