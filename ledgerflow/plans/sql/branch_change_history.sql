-- uses: line_records
WITH f AS (
  SELECT institution_name, branch_number, arrived_at, line_id,
    [deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016] AS d,
    lag([deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016])
      OVER (PARTITION BY institution_name, branch_number ORDER BY arrived_at, line_id) AS prev
  FROM line_branches WHERE is_valid
), o AS (SELECT * FROM f WHERE prev IS NULL OR prev <> d)
SELECT institution_name, branch_number, arrived_at AS valid_from,
  lead(arrived_at) OVER (PARTITION BY institution_name, branch_number ORDER BY arrived_at, line_id) AS valid_to,
  d[1] AS deposits2010, d[2] AS deposits2011, d[3] AS deposits2012, d[4] AS deposits2013, d[5] AS deposits2014,
  d[6] AS deposits2015, d[7] AS deposits2016
FROM o
