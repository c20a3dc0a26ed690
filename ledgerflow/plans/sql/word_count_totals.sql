-- uses: feed_tokens
SELECT word, count(*) AS count FROM feed_tokens GROUP BY word
