WITH ordered AS (
  SELECT *, lag(received_at) OVER (PARTITION BY channel, seq ORDER BY received_at, value, sent_at NULLS LAST) AS before FROM text_lines
)
SELECT channel, seq, sent_at, received_at, value FROM ordered
WHERE before IS NULL OR received_at >= before + INTERVAL 10 MINUTE
