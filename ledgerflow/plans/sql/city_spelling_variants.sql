-- uses: line_records
WITH s AS (SELECT city, count(*) AS n, trim(city, ' ') AS t FROM line_branches WHERE is_valid GROUP BY city),
u AS (
  SELECT city, n, lower(nfc_normalize(CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                                         THEN substr(t, 2, length(t) - 2) ELSE t END)) AS norm
  FROM s
)
SELECT norm, list_sort(list(city)) AS variants, sum(n)::BIGINT AS lines FROM u GROUP BY norm HAVING count(*) >= 2
