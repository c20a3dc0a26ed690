SELECT channel, seq, sent_at, received_at, value, received_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY channel, seq ORDER BY received_at, value, sent_at NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY channel, seq) AS received_copies
  FROM text_lines
) WHERE rn = 1
