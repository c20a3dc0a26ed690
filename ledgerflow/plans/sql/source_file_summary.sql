-- uses: csv_records, line_records
SELECT b.source_file, count(*) AS lines, count(*) FILTER (WHERE b.is_header) AS header_lines,
  arg_min(b.is_header, b.line_no) AS first_is_header, min(b.arrived_at) AS first_arrival, max(b.arrived_at) AS last_arrival,
  count(*) FILTER (WHERE c.outcome = 'valid') AS csv_valid, count(*) FILTER (WHERE l.is_valid) AS line_valid,
  count(DISTINCT b.value) AS distinct_values
FROM (SELECT line_id, source_file, line_no, arrived_at, value,
        starts_with(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, 'Institution Name,') AS is_header
      FROM branch_lines) b
JOIN csv_lines c ON c.line_id = b.line_id
JOIN line_branches l ON l.line_id = b.line_id
GROUP BY b.source_file
