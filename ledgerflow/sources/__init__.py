"""Readers: the service's Parquet tables (batch and streaming), delivered CSV files and live line feeds."""
