-- uses: line_records, register_rows
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon, count(*) AS branches,
  sum(deposits2016)::BIGINT AS deposits2016
FROM register_rows WHERE NOT (latitude = 0 AND longitude = 0) GROUP BY 1, 2
