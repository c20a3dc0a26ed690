-- uses: csv_records
SELECT institution_name, is_main_office, branch_name, branch_number,
  CASE WHEN outcome = 'valid' THEN make_date(CAST(split_part(established_date, '/', 3) AS BIGINT), CAST(split_part(established_date, '/', 1) AS BIGINT), CAST(split_part(established_date, '/', 2) AS BIGINT)) END AS established_date,
  CASE WHEN outcome = 'valid' THEN make_date(CAST(split_part(acquired_date, '/', 3) AS BIGINT), CAST(split_part(acquired_date, '/', 1) AS BIGINT), CAST(split_part(acquired_date, '/', 2) AS BIGINT)) END AS acquired_date,
  street_address, city, county, state, zip_code, latitude, longitude,
  deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016,
  outcome = 'valid' AS is_valid
FROM csv_rows
