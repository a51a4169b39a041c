"""Structured Streaming jobs whose results do not depend on micro-batch boundaries or input order.

None of them sets a watermark, because dropping late rows would make the counts incorrect. Results
that grow over time are stored in time-partitioned tables, and each trigger reads only the affected
partitions. Aggregates that grow with the vocabulary are kept in Spark's state store.
"""
