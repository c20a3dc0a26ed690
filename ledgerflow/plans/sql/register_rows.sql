-- The branch register: latest valid line-rule filing per (institution_name, branch_number).
register_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY institution_name, branch_number ORDER BY arrived_at DESC, line_id DESC) AS rn,
      count(*) OVER (PARTITION BY institution_name, branch_number) AS filings
    FROM line_branches WHERE is_valid
  ) WHERE rn = 1
)
