-- uses: csv_records
SELECT '(' || city || ',' || concat_ws(',', d0, d1, d2, d3, d4, d5, d6) || ')' AS line FROM (
  SELECT CASE WHEN outcome = 'valid' THEN city ELSE 'Empty' END AS city,
    sum(CASE WHEN outcome = 'valid' THEN deposits2010 ELSE 0 END)::BIGINT AS d0, sum(CASE WHEN outcome = 'valid' THEN deposits2011 ELSE 0 END)::BIGINT AS d1,
    sum(CASE WHEN outcome = 'valid' THEN deposits2012 ELSE 0 END)::BIGINT AS d2, sum(CASE WHEN outcome = 'valid' THEN deposits2013 ELSE 0 END)::BIGINT AS d3,
    sum(CASE WHEN outcome = 'valid' THEN deposits2014 ELSE 0 END)::BIGINT AS d4, sum(CASE WHEN outcome = 'valid' THEN deposits2015 ELSE 0 END)::BIGINT AS d5,
    sum(CASE WHEN outcome = 'valid' THEN deposits2016 ELSE 0 END)::BIGINT AS d6
  FROM csv_rows GROUP BY 1
)
