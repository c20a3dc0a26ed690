-- uses: feed_tokens
SELECT channel, seq, word FROM feed_tokens
