-- uses: line_records, register_rows
WITH y AS (
  SELECT institution_name, branch_number, unnest([2011, 2012, 2013, 2014, 2015, 2016]) AS year,
    unnest([deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015]) AS prev,
    unnest([deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016]) AS curr
  FROM register_rows
)
SELECT institution_name, branch_number, CAST(year AS INTEGER) AS year, prev, curr, 1 - curr / prev AS drop
FROM y WHERE prev > 0 AND curr < prev / 2
