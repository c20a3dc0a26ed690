-- uses: csv_records
SELECT '(' || concat_ws(',', institution_name, CAST(is_main_office AS VARCHAR), branch_name, branch_number, established_date,
  acquired_date, street_address, city, county, state, zip_code, latitude_text, longitude_text,
  deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016) || ')' AS line
FROM csv_rows
