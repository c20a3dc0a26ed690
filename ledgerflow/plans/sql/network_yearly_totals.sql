-- uses: line_records, register_rows
WITH y AS (
  SELECT CAST(year AS INTEGER) AS year, sum(d)::BIGINT AS deposits, count(*) FILTER (WHERE d <> 0) AS branches_reporting
  FROM (UNPIVOT (SELECT deposits2010 AS "2010", deposits2011 AS "2011", deposits2012 AS "2012", deposits2013 AS "2013",
          deposits2014 AS "2014", deposits2015 AS "2015", deposits2016 AS "2016" FROM register_rows)
        ON "2010", "2011", "2012", "2013", "2014", "2015", "2016" INTO NAME year VALUE d)
  GROUP BY 1
)
SELECT year, deposits, branches_reporting,
  CASE WHEN lag(deposits) OVER (ORDER BY year) <> 0 THEN deposits / lag(deposits) OVER (ORDER BY year) - 1 END AS yoy
FROM y
