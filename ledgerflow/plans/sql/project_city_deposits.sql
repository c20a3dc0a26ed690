-- uses: line_records
SELECT line_id, CASE WHEN is_valid THEN city ELSE 'Empty' END AS city,
  coalesce(deposits2010, 0) AS deposits2010, coalesce(deposits2011, 0) AS deposits2011, coalesce(deposits2012, 0) AS deposits2012,
  coalesce(deposits2013, 0) AS deposits2013, coalesce(deposits2014, 0) AS deposits2014, coalesce(deposits2015, 0) AS deposits2015,
  coalesce(deposits2016, 0) AS deposits2016
FROM line_branches
