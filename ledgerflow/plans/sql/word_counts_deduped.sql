WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, seq ORDER BY received_at, value, sent_at NULLS LAST) AS rn FROM text_lines)
  WHERE rn = 1
)
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM kept) GROUP BY word
