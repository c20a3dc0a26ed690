"""The batch job and the named queries, each a function of (session, tables folder) returning a DataFrame."""
