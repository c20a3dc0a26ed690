-- uses: csv_records
SELECT city, state, count(*) AS branch_rows, sum(deposits2010)::BIGINT AS deposits2010, sum(deposits2011)::BIGINT AS deposits2011, sum(deposits2012)::BIGINT AS deposits2012, sum(deposits2013)::BIGINT AS deposits2013, sum(deposits2014)::BIGINT AS deposits2014, sum(deposits2015)::BIGINT AS deposits2015, sum(deposits2016)::BIGINT AS deposits2016 FROM csv_rows WHERE outcome = 'valid' GROUP BY city, state
