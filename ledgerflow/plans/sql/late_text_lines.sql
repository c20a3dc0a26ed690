SELECT channel, date_trunc('hour', sent_at) AS hour,
  CASE WHEN sent_at IS NULL THEN 'unstamped' WHEN received_at < sent_at THEN 'skewed'
       WHEN received_at > sent_at + INTERVAL 5 MINUTE THEN 'late' ELSE 'on_time' END AS class,
  count(*) AS lines, max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM text_lines GROUP BY 1, 2, 3
