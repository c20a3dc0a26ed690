WITH gaps AS (
  SELECT channel, received_at,
    coalesce(received_at > lag(received_at) OVER (PARTITION BY channel ORDER BY received_at) + INTERVAL 15 MINUTE, true) AS opens
  FROM text_lines
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY channel ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS period FROM gaps
),
periods AS (
  SELECT channel, min(received_at) AS period_start, max(received_at) AS period_end, count(*) AS lines FROM numbered GROUP BY channel, period
)
SELECT *, epoch_us(lead(period_start) OVER (PARTITION BY channel ORDER BY period_start)) / 1e6 - epoch_us(period_end) / 1e6 AS silence_seconds
FROM periods
