-- uses: csv_records
WITH filed AS (
  SELECT r.*, lower(trim(institution_name, ' ')) AS institution, b.arrived_at,
    row_number() OVER (PARTITION BY lower(trim(institution_name, ' ')), branch_number ORDER BY b.arrived_at DESC, r.line_id DESC) AS place
  FROM csv_rows r JOIN branch_lines b USING (line_id)
  WHERE outcome = 'valid' OR (acquired_date = '' AND regexp_full_match(established_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}')
    AND TRY(make_date(CAST(split_part(established_date, '/', 3) AS BIGINT), CAST(split_part(established_date, '/', 1) AS BIGINT), CAST(split_part(established_date, '/', 2) AS BIGINT))) IS NOT NULL)
),
amounts AS (
  SELECT state, county, institution, 2010 + i::INT AS year,
    greatest([deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016][i + 1], 0) AS amount
  FROM filed, range(7) t(i) WHERE place = 1
),
held AS (SELECT state, county, year, institution, sum(amount)::BIGINT AS deposits FROM amounts GROUP BY ALL),
shares AS (SELECT *, sum(deposits) OVER (PARTITION BY state, county, year) AS total FROM held)
SELECT state, county, year, sum(deposits)::BIGINT AS deposits, count(*) FILTER (WHERE deposits > 0) AS institutions,
  CASE WHEN max(total) > 0 THEN sum(pow(100.0 * deposits / total, 2)) END AS hhi,
  CASE WHEN max(total) > 0 THEN first(institution ORDER BY deposits DESC, institution) END AS leader,
  CASE WHEN max(total) > 0 THEN max(deposits)::DOUBLE / max(total) END AS leader_share
FROM shares GROUP BY state, county, year
