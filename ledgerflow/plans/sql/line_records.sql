-- Line rules over branch_lines: one row per line with is_valid, reason and typed fields.
line_records AS (
  SELECT line_id, source_file, line_no, arrived_at, value, t,
    CASE
      WHEN len(t) <> 20 THEN 'token_count'
      WHEN NOT (regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL) THEN 'flag'
      WHEN NOT (regexp_full_match(t[4], '[+-]?[0-9]+') AND TRY_CAST(t[4] AS INTEGER) IS NOT NULL) THEN 'branch_number'
      WHEN NOT (regexp_full_match(t[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}')
                AND TRY(make_date(CAST(split_part(t[5], '/', 3) AS BIGINT), CAST(split_part(t[5], '/', 1) AS BIGINT), CAST(split_part(t[5], '/', 2) AS BIGINT))) IS NOT NULL) THEN 'established_date'
      WHEN NOT (regexp_full_match(t[6], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}')
                AND TRY(make_date(CAST(split_part(t[6], '/', 3) AS BIGINT), CAST(split_part(t[6], '/', 1) AS BIGINT), CAST(split_part(t[6], '/', 2) AS BIGINT))) IS NOT NULL) THEN 'acquired_date'
      WHEN NOT ((t[12] = '' OR regexp_full_match(t[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
                AND (t[13] = '' OR regexp_full_match(t[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) THEN 'coordinates'
      WHEN NOT list_bool_and(list_transform(t[14:20], lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) THEN 'deposits'
    END AS reason
  FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS t FROM branch_lines)
),
line_branches AS (
  SELECT line_id, source_file, line_no, arrived_at, value,
    reason IS NULL AS is_valid, reason,
    CASE WHEN reason IS NULL THEN t[1] END AS institution_name,
    CASE WHEN reason IS NULL THEN CAST(t[2] AS INTEGER) = 1 END AS is_main_office,
    CASE WHEN reason IS NULL THEN t[3] END AS branch_name,
    CASE WHEN reason IS NULL THEN CAST(t[4] AS INTEGER) END AS branch_number,
    CASE WHEN reason IS NULL THEN make_date(CAST(split_part(t[5], '/', 3) AS BIGINT), CAST(split_part(t[5], '/', 1) AS BIGINT), CAST(split_part(t[5], '/', 2) AS BIGINT)) END AS established_date,
    CASE WHEN reason IS NULL THEN make_date(CAST(split_part(t[6], '/', 3) AS BIGINT), CAST(split_part(t[6], '/', 1) AS BIGINT), CAST(split_part(t[6], '/', 2) AS BIGINT)) END AS acquired_date,
    CASE WHEN reason IS NULL THEN t[7] END AS street_address,
    CASE WHEN reason IS NULL THEN t[8] END AS city,
    CASE WHEN reason IS NULL THEN t[9] END AS county,
    CASE WHEN reason IS NULL THEN t[10] END AS state,
    CASE WHEN reason IS NULL THEN t[11] END AS zip_code,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[12] = '' THEN '0' ELSE t[12] END AS FLOAT) END AS latitude,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[13] = '' THEN '0' ELSE t[13] END AS FLOAT) END AS longitude,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[14] = '' THEN '0' ELSE t[14] END AS BIGINT) END AS deposits2010,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[15] = '' THEN '0' ELSE t[15] END AS BIGINT) END AS deposits2011,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[16] = '' THEN '0' ELSE t[16] END AS BIGINT) END AS deposits2012,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[17] = '' THEN '0' ELSE t[17] END AS BIGINT) END AS deposits2013,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[18] = '' THEN '0' ELSE t[18] END AS BIGINT) END AS deposits2014,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[19] = '' THEN '0' ELSE t[19] END AS BIGINT) END AS deposits2015,
    CASE WHEN reason IS NULL THEN CAST(CASE WHEN t[20] = '' THEN '0' ELSE t[20] END AS BIGINT) END AS deposits2016
  FROM line_records
)
