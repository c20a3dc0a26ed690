-- uses: feed_tokens
SELECT word, unnest(range(1, count(*) + 1)) AS count FROM feed_tokens GROUP BY word
