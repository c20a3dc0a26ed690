-- uses: line_records
SELECT city, make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 3600000000) AS window_start,
  make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 3600000000 + 3600000000) AS window_end,
  count(*) AS line_count, sum(deposits2010)::BIGINT AS deposits2010, sum(deposits2011)::BIGINT AS deposits2011, sum(deposits2012)::BIGINT AS deposits2012, sum(deposits2013)::BIGINT AS deposits2013, sum(deposits2014)::BIGINT AS deposits2014, sum(deposits2015)::BIGINT AS deposits2015, sum(deposits2016)::BIGINT AS deposits2016
FROM line_branches WHERE is_valid GROUP BY 1, 2, 3
