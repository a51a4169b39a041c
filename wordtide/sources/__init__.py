"""Data sources: Parquet tables with declared schemas, streaming replay of those tables, and Kafka."""
