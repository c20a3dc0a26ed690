-- uses: line_records, register_rows
SELECT institution_name, branch_number, city, deposits2016, city_total,
  CASE WHEN city_total <> 0 THEN deposits2016 / city_total END AS share
FROM (SELECT *, (sum(deposits2016) OVER (PARTITION BY city))::BIGINT AS city_total FROM register_rows)
