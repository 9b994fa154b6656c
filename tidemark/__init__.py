"""tidemark: change capture and table replication as Spark DataFrame jobs.

Row changes, table snapshots and incremental polls become a versioned change
log; the log travels between sites as JSON events and is applied to replica
tables with loop prevention, idempotent redelivery, version-based conflict
resolution and foreign-key checks, in batch or with Structured Streaming.
"""

__all__ = ["model"]
