-- uses: line_records, register_rows
SELECT institution_name, branch_number, city, state, established_date, line_id FROM register_rows
WHERE deposits2010 = 0 AND deposits2011 = 0 AND deposits2012 = 0 AND deposits2013 = 0 AND deposits2014 = 0
  AND deposits2015 = 0 AND deposits2016 = 0
