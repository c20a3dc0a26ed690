-- uses: line_records, register_rows
WITH t AS (
  SELECT city, unnest([-3, -2, -1, 0, 1, 2, 3]) AS x,
    CAST(unnest([sum(deposits2010), sum(deposits2011), sum(deposits2012), sum(deposits2013), sum(deposits2014),
                 sum(deposits2015), sum(deposits2016)]) AS DOUBLE) AS t
  FROM register_rows GROUP BY city
), f AS (SELECT city, regr_slope(t, x) AS slope, avg(t) AS a, max(t) = min(t) AS flat FROM t GROUP BY city)
SELECT f.city, any_value(slope) AS slope, any_value(a) + 4 * any_value(slope) AS forecast2017,
  CASE WHEN any_value(flat) THEN NULL
       ELSE 1 - sum(power(t.t - (f.a + f.slope * t.x), 2)) / sum(power(t.t - f.a, 2)) END AS r2
FROM f JOIN t ON t.city = f.city GROUP BY f.city
