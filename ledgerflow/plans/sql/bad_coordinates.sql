-- uses: line_records, register_rows
SELECT * FROM (
  SELECT institution_name, branch_number, latitude, longitude,
    CASE WHEN latitude = 0 OR longitude = 0 THEN 'missing'
      WHEN latitude BETWEEN -180 AND -60 AND longitude BETWEEN 18 AND 72 THEN 'swapped'
      WHEN latitude NOT BETWEEN 18 AND 72 OR longitude NOT BETWEEN -180 AND -60 THEN 'out_of_range' END AS issue
  FROM register_rows
) WHERE issue IS NOT NULL
