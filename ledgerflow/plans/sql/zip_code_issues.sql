-- uses: line_records, register_rows
SELECT state, CASE WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN 'five'
  WHEN regexp_full_match(zip_code, '[0-9]{5}-[0-9]{4}') THEN 'zip4'
  WHEN regexp_full_match(zip_code, '[0-9]{1,4}') THEN 'short' WHEN zip_code = '' THEN 'blank' ELSE 'other' END AS form,
  count(*) AS branches
FROM register_rows GROUP BY 1, 2
