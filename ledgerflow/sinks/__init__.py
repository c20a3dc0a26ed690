"""Delivery: text files, console output, bulk search-index requests and file-system helpers."""
