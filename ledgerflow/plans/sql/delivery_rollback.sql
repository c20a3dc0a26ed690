-- uses: line_records
WITH wrong AS (SELECT max(source_file) AS name FROM branch_lines),
ranked AS (
  SELECT *, source_file = (SELECT name FROM wrong) AS withdrawn,
    row_number() OVER (PARTITION BY institution_name, branch_number ORDER BY arrived_at DESC, line_id DESC) AS place
  FROM line_branches WHERE is_valid
),
held AS (SELECT institution_name, branch_number, line_id AS withdrawn_line_id FROM ranked WHERE place = 1 AND withdrawn),
remaining AS (
  SELECT * FROM ranked WHERE NOT withdrawn
  QUALIFY row_number() OVER (PARTITION BY institution_name, branch_number ORDER BY arrived_at DESC, line_id DESC) = 1
)
SELECT institution_name, branch_number, withdrawn_line_id, CASE WHEN r.line_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
  r.line_id, r.arrived_at, r.deposits2010, r.deposits2011, r.deposits2012, r.deposits2013, r.deposits2014, r.deposits2015, r.deposits2016
FROM held LEFT JOIN remaining r USING (institution_name, branch_number)
