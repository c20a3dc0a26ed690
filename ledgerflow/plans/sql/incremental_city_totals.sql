-- uses: csv_records
SELECT CASE WHEN outcome = 'valid' THEN city ELSE 'Empty' END AS city,
  sum(CASE WHEN outcome = 'valid' THEN deposits2010 ELSE 0 END)::BIGINT AS deposits2010,
  sum(CASE WHEN outcome = 'valid' THEN deposits2011 ELSE 0 END)::BIGINT AS deposits2011,
  sum(CASE WHEN outcome = 'valid' THEN deposits2012 ELSE 0 END)::BIGINT AS deposits2012,
  sum(CASE WHEN outcome = 'valid' THEN deposits2013 ELSE 0 END)::BIGINT AS deposits2013,
  sum(CASE WHEN outcome = 'valid' THEN deposits2014 ELSE 0 END)::BIGINT AS deposits2014,
  sum(CASE WHEN outcome = 'valid' THEN deposits2015 ELSE 0 END)::BIGINT AS deposits2015,
  sum(CASE WHEN outcome = 'valid' THEN deposits2016 ELSE 0 END)::BIGINT AS deposits2016
FROM csv_rows GROUP BY 1
