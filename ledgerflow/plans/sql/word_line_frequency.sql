-- uses: feed_tokens
SELECT word, count(DISTINCT (channel, seq)) AS messages, count(DISTINCT channel) AS channels FROM feed_tokens GROUP BY word
