-- uses: feed_tokens
SELECT channel, word, count(*) AS count FROM feed_tokens GROUP BY channel, word
