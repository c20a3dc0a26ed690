-- uses: feed_tokens
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM feed_tokens GROUP BY word) ORDER BY count DESC, word LIMIT 20
