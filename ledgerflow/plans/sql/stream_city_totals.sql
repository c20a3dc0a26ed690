-- uses: line_records
WITH p AS (
  SELECT CASE WHEN is_valid THEN city ELSE 'Empty' END AS city,
    make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000) AS window_start,
    coalesce(deposits2010, 0) AS deposits2010, coalesce(deposits2011, 0) AS deposits2011, coalesce(deposits2012, 0) AS deposits2012,
    coalesce(deposits2013, 0) AS deposits2013, coalesce(deposits2014, 0) AS deposits2014, coalesce(deposits2015, 0) AS deposits2015,
    coalesce(deposits2016, 0) AS deposits2016
  FROM line_branches
)
SELECT city, window_start, window_start + INTERVAL 10 MILLISECOND AS window_end, sum(deposits2010)::BIGINT AS deposits2010, sum(deposits2011)::BIGINT AS deposits2011, sum(deposits2012)::BIGINT AS deposits2012, sum(deposits2013)::BIGINT AS deposits2013, sum(deposits2014)::BIGINT AS deposits2014, sum(deposits2015)::BIGINT AS deposits2015, sum(deposits2016)::BIGINT AS deposits2016 FROM p
WHERE lower(city) <> 'empty' GROUP BY city, window_start
