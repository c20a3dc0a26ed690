WITH m AS (
  SELECT source_file, line_no, arrived_at,
    min(arrived_at) OVER (PARTITION BY source_file ORDER BY line_no RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
  FROM branch_lines
)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE later_min < arrived_at) AS late_lines,
  coalesce(max(CASE WHEN later_min < arrived_at THEN (epoch_us(arrived_at) - epoch_us(later_min)) / 1e6 END), 0.0) AS max_delay_seconds,
  (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1e6 AS span_seconds
FROM m GROUP BY source_file
