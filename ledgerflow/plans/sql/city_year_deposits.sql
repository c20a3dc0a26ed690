-- uses: csv_records
WITH t AS (
  SELECT CASE WHEN outcome = 'valid' THEN city ELSE 'Empty' END AS city,
    sum(CASE WHEN outcome = 'valid' THEN deposits2010 ELSE 0 END) AS d0, sum(CASE WHEN outcome = 'valid' THEN deposits2011 ELSE 0 END) AS d1,
    sum(CASE WHEN outcome = 'valid' THEN deposits2012 ELSE 0 END) AS d2, sum(CASE WHEN outcome = 'valid' THEN deposits2013 ELSE 0 END) AS d3,
    sum(CASE WHEN outcome = 'valid' THEN deposits2014 ELSE 0 END) AS d4, sum(CASE WHEN outcome = 'valid' THEN deposits2015 ELSE 0 END) AS d5,
    sum(CASE WHEN outcome = 'valid' THEN deposits2016 ELSE 0 END) AS d6
  FROM csv_rows GROUP BY 1
)
SELECT city, CAST(unnest([2010, 2011, 2012, 2013, 2014, 2015, 2016]) AS INTEGER) AS year,
  CAST(unnest([d0, d1, d2, d3, d4, d5, d6]) AS BIGINT) AS deposits
FROM t
