-- uses: line_records, register_rows
SELECT state, city, deposits2016, CAST(rank() OVER (PARTITION BY state ORDER BY deposits2016 DESC) AS INTEGER) AS rank
FROM (SELECT state, city, sum(deposits2016)::BIGINT AS deposits2016 FROM register_rows GROUP BY state, city)
