-- uses: line_records
SELECT * EXCLUDE (source_file, line_no, arrived_at, value, reason) FROM line_branches
