-- CSV rules over branch_lines: outcome per line (skipped, dropped, invalid, valid) and scanned fields.
csv_fields AS (
  SELECT line_id, source_file, line_no, arrived_at, value,
    line_no = min(line_no) OVER (PARTITION BY source_file) AS is_first,
    list_transform(regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1), lambda x: replace(x, '"', '')) AS f
  FROM branch_lines
),
csv_checked AS (
  SELECT *,
    CASE
      WHEN len(f) < 20 THEN 'field_count'
      WHEN lower(f[2]) NOT IN ('1', '0', 'true', 'false') THEN 'flag'
      WHEN NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL) THEN 'branch_number'
      WHEN NOT (regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'coordinates'
      WHEN NOT list_bool_and(list_transform(f[14:20], lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'deposits'
    END AS drop_reason,
    CASE
      WHEN NOT (regexp_full_match(f[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}')
                AND TRY(make_date(CAST(split_part(f[5], '/', 3) AS BIGINT), CAST(split_part(f[5], '/', 1) AS BIGINT), CAST(split_part(f[5], '/', 2) AS BIGINT))) IS NOT NULL) THEN 'established_date'
      WHEN NOT (regexp_full_match(f[6], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}')
                AND TRY(make_date(CAST(split_part(f[6], '/', 3) AS BIGINT), CAST(split_part(f[6], '/', 1) AS BIGINT), CAST(split_part(f[6], '/', 2) AS BIGINT))) IS NOT NULL) THEN 'acquired_date'
    END AS date_reason
  FROM csv_fields
),
csv_lines AS (
  SELECT line_id, source_file, line_no, value, f,
    CASE WHEN is_first THEN 'skipped' WHEN drop_reason IS NOT NULL THEN 'dropped'
         WHEN date_reason IS NOT NULL THEN 'invalid' ELSE 'valid' END AS outcome,
    CASE WHEN is_first THEN NULL WHEN drop_reason IS NOT NULL THEN drop_reason ELSE date_reason END AS reason
  FROM csv_checked
),
csv_rows AS (
  SELECT line_id, outcome,
    f[1] AS institution_name, lower(f[2]) IN ('1', 'true') AS is_main_office, f[3] AS branch_name,
    CAST(f[4] AS INTEGER) AS branch_number, f[5] AS established_date, f[6] AS acquired_date,
    f[7] AS street_address, f[8] AS city, f[9] AS county, f[10] AS state, f[11] AS zip_code,
    CAST(f[12] AS FLOAT) AS latitude, CAST(f[13] AS FLOAT) AS longitude,
    CAST(f[14] AS BIGINT) AS deposits2010, CAST(f[15] AS BIGINT) AS deposits2011, CAST(f[16] AS BIGINT) AS deposits2012,
    CAST(f[17] AS BIGINT) AS deposits2013, CAST(f[18] AS BIGINT) AS deposits2014, CAST(f[19] AS BIGINT) AS deposits2015,
    CAST(f[20] AS BIGINT) AS deposits2016,
    -- shortest plain text of the 32-bit float: the fewest decimals whose rounding reads back as the same float
    printf('%.' || list_filter(range(1, 46), lambda k: CAST(round(CAST(CAST(f[12] AS FLOAT) AS DOUBLE), CAST(k AS INTEGER)) AS FLOAT) = CAST(f[12] AS FLOAT))[1] || 'f',
           round(CAST(CAST(f[12] AS FLOAT) AS DOUBLE), CAST(list_filter(range(1, 46), lambda k: CAST(round(CAST(CAST(f[12] AS FLOAT) AS DOUBLE), CAST(k AS INTEGER)) AS FLOAT) = CAST(f[12] AS FLOAT))[1] AS INTEGER))) AS latitude_text,
    printf('%.' || list_filter(range(1, 46), lambda k: CAST(round(CAST(CAST(f[13] AS FLOAT) AS DOUBLE), CAST(k AS INTEGER)) AS FLOAT) = CAST(f[13] AS FLOAT))[1] || 'f',
           round(CAST(CAST(f[13] AS FLOAT) AS DOUBLE), CAST(list_filter(range(1, 46), lambda k: CAST(round(CAST(CAST(f[13] AS FLOAT) AS DOUBLE), CAST(k AS INTEGER)) AS FLOAT) = CAST(f[13] AS FLOAT))[1] AS INTEGER))) AS longitude_text
  FROM csv_lines WHERE outcome IN ('valid', 'invalid')
)
