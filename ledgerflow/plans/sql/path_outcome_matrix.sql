-- uses: csv_records, line_records
SELECT c.outcome AS csv_outcome, CASE WHEN l.is_valid THEN 'valid' ELSE 'invalid' END AS line_outcome, count(*) AS lines
FROM csv_lines c JOIN line_branches l USING (line_id) GROUP BY 1, 2
