-- uses: csv_records
SELECT line_id, outcome, reason FROM csv_lines
