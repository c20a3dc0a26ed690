WITH l AS (
  SELECT value, make_timestamp(epoch_us(sent_at) - epoch_us(sent_at) % 60000000) AS window_start, received_at
  FROM text_lines WHERE sent_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, word, count(*) AS count
FROM (SELECT window_start, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM l
      WHERE received_at <= window_start + INTERVAL 11 MINUTE)
GROUP BY 1, 2, 3
