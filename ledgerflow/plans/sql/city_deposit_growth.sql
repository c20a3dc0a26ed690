-- uses: line_records, register_rows
SELECT city, branches, total2010, total2016, total2016 - total2010 AS change,
  CASE WHEN total2010 <> 0 THEN total2016 / total2010 - 1 END AS growth,
  CASE WHEN total2010 > 0 AND total2016 >= 0 THEN pow(total2016 / total2010, 1.0 / 6) - 1 END AS cagr
FROM (SELECT city, count(*) AS branches, sum(deposits2010)::BIGINT AS total2010, sum(deposits2016)::BIGINT AS total2016
      FROM register_rows GROUP BY city)
