"""Column expressions shared by batch and streaming code: the two branch-line parsers, word tokens and text rendering."""
