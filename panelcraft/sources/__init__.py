"""Readers and writers: Parquet tables, headed CSV, JSON Lines, published layers."""
