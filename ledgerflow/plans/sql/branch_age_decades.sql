-- uses: line_records, register_rows
SELECT CAST(floor(year(established_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS branches,
  sum(deposits2016)::BIGINT AS deposits2016, avg(deposits2016) AS avg_deposits2016
FROM register_rows GROUP BY 1
