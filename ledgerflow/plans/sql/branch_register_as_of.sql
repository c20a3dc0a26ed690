-- uses: line_records, register_rows
SELECT institution_name, branch_number, line_id, arrived_at, deposits2010, deposits2011, deposits2012, deposits2013,
  deposits2014, deposits2015, deposits2016
FROM register_rows
