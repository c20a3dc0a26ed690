SELECT channel, seq, sent_at, received_at, value FROM text_lines
