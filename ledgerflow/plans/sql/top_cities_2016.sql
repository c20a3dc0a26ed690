-- uses: line_records, register_rows
SELECT CAST(row_number() OVER (ORDER BY deposits2016 DESC, city) AS INTEGER) AS rank, city, deposits2016
FROM (SELECT city, sum(deposits2016)::BIGINT AS deposits2016 FROM register_rows GROUP BY city)
ORDER BY deposits2016 DESC, city LIMIT 10
