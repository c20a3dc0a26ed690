WITH t AS (SELECT regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM text_lines),
p AS (SELECT unnest(list_zip(w[1:len(w) - 1], w[2:len(w)])) AS pr FROM t WHERE len(w) >= 2)
SELECT pr[1] AS first, pr[2] AS second, count(*) AS count FROM p GROUP BY 1, 2 HAVING count(*) >= 2
