-- uses: line_records, register_rows
WITH p AS (
  SELECT institution_name, branch_number, deposits2016, unnest([-2.5, -1.5, -0.5, 0.5, 1.5, 2.5]) AS x,
    CAST(unnest([deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015]) AS DOUBLE) AS d
  FROM register_rows
), f AS (
  SELECT institution_name, branch_number, any_value(deposits2016) AS d16, avg(d) AS a, sum(x * d) / 17.5 AS b
  FROM p GROUP BY institution_name, branch_number
), g AS (
  SELECT f.institution_name, f.branch_number, any_value(f.a + 3.5 * f.b) AS predicted2016,
    any_value(f.d16 - (f.a + 3.5 * f.b)) AS residual, sqrt(avg(power(p.d - (f.a + f.b * p.x), 2))) AS fit_rmse
  FROM f JOIN p ON p.institution_name = f.institution_name AND p.branch_number = f.branch_number
  GROUP BY f.institution_name, f.branch_number
)
SELECT institution_name, branch_number, predicted2016, residual, fit_rmse,
  abs(residual) > 3 * fit_rmse AND abs(residual) > 0 AS anomaly
FROM g
