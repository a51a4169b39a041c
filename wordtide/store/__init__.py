"""Data sinks: Parquet tables that tolerate duplicate writes, and a hook for live stores.

This package never overwrites or deletes a caller's files. Writes either append or publish a new
directory, and each table assumes a single writer at a time.
"""
