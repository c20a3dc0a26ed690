SELECT value, count(*) AS copies, count(DISTINCT source_file) AS files, min(line_id) AS first_line_id
FROM branch_lines WHERE value <> '' GROUP BY value HAVING count(*) >= 2
