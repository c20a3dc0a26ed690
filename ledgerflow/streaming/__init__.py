"""Structured Streaming jobs: windowed city totals into the index, the line archive, landing, running word counts and monitors."""
