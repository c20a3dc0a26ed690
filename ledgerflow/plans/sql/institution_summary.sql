-- uses: line_records, register_rows
SELECT institution_name, count(*) AS branches, count(*) FILTER (WHERE is_main_office) AS main_offices,
  count(DISTINCT city) AS cities, min(established_date) AS first_established, sum(deposits2016)::BIGINT AS deposits2016,
  coalesce(sum(deposits2016) FILTER (WHERE is_main_office), 0)::BIGINT AS main_office_deposits2016
FROM register_rows GROUP BY institution_name
