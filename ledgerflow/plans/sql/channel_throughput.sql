SELECT channel, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 60000000) AS window_start,
  count(*) AS lines, sum(length(value))::BIGINT AS chars, count(*) FILTER (WHERE value = '') AS empty_lines
FROM text_lines GROUP BY 1, 2
