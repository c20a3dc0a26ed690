-- Word tokens of every text_lines row: lower-cased, split on anything but ASCII letters, digits, underscore.
feed_tokens AS (
  SELECT channel, seq, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines
)
