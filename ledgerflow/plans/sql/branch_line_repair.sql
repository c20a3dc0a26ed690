-- uses: line_records
WITH cut AS (
  -- a comma with an odd number of quotes before it becomes a mark that the split passes over
  SELECT line_id, list_transform(string_split(array_to_string(list_transform(string_split(regexp_replace(value, '^\x{feff}', ''), '"'),
      lambda part, i: CASE WHEN i % 2 = 0 THEN replace(part, ',', chr(1)) ELSE part END), ''), ','),
    lambda field: trim(replace(field, chr(1), ','), ' ')) AS f
  FROM line_branches WHERE NOT is_valid
),
plain AS (
  SELECT line_id, f, regexp_replace(replace(f[4], ',', ''), '\.0$', '') AS number,
    list_transform(f[14:20], lambda x: CASE WHEN x = '' THEN '0' ELSE regexp_replace(replace(x, ',', ''), '\.0$', '') END) AS d,
    list_transform(f[5:6], lambda x: CASE
      WHEN regexp_full_match(x, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}')
        THEN TRY(make_date(CAST(split_part(x, '/', 3) AS BIGINT), CAST(split_part(x, '/', 1) AS BIGINT), CAST(split_part(x, '/', 2) AS BIGINT)))
      WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(x AS DATE) END) AS dates
  FROM cut
),
judged AS (
  SELECT *, coalesce(len(f) >= 20 AND lower(f[2]) IN ('1', '0', 'true', 'false')
    AND regexp_full_match(number, '[+-]?[0-9]+') AND TRY_CAST(number AS INTEGER) IS NOT NULL
    AND dates[1] IS NOT NULL AND (dates[2] IS NOT NULL OR f[6] = '')
    AND list_bool_and(list_transform(f[12:13], lambda x: x = '' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
    AND list_bool_and(list_transform(d, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), false) AS ok
  FROM plain
)
SELECT line_id, CASE WHEN ok THEN 'repaired' ELSE 'unrepairable' END AS status,
  CASE WHEN ok THEN f[1] END AS institution_name, CASE WHEN ok THEN lower(f[2]) IN ('1', 'true') END AS is_main_office,
  CASE WHEN ok THEN f[3] END AS branch_name, CASE WHEN ok THEN CAST(number AS INTEGER) END AS branch_number,
  CASE WHEN ok THEN dates[1] END AS established_date, CASE WHEN ok THEN dates[2] END AS acquired_date,
  CASE WHEN ok THEN f[7] END AS street_address, CASE WHEN ok THEN f[8] END AS city, CASE WHEN ok THEN f[9] END AS county,
  CASE WHEN ok THEN f[10] END AS state, CASE WHEN ok THEN f[11] END AS zip_code,
  CASE WHEN ok THEN CAST(CASE WHEN f[12] = '' THEN '0' ELSE f[12] END AS FLOAT) END AS latitude,
  CASE WHEN ok THEN CAST(CASE WHEN f[13] = '' THEN '0' ELSE f[13] END AS FLOAT) END AS longitude,
  CASE WHEN ok THEN CAST(d[1] AS BIGINT) END AS deposits2010, CASE WHEN ok THEN CAST(d[2] AS BIGINT) END AS deposits2011,
  CASE WHEN ok THEN CAST(d[3] AS BIGINT) END AS deposits2012, CASE WHEN ok THEN CAST(d[4] AS BIGINT) END AS deposits2013,
  CASE WHEN ok THEN CAST(d[5] AS BIGINT) END AS deposits2014, CASE WHEN ok THEN CAST(d[6] AS BIGINT) END AS deposits2015,
  CASE WHEN ok THEN CAST(d[7] AS BIGINT) END AS deposits2016
FROM judged
