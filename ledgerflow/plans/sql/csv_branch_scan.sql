-- uses: csv_records
SELECT * EXCLUDE (line_id, outcome, latitude_text, longitude_text) FROM csv_rows
