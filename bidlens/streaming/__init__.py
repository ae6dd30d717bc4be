"""Structured Streaming versions of the continuous reports.

Every stream reads raw log lines from a folder of Parquet files as they
arrive, parses them exactly like the batch ingest, and keeps its running
aggregates in Spark's state store under a checkpoint folder.  Results go
to a *changelog* table: each micro-batch writes the groups it changed into
its own ``batch_id=<n>`` folder, replacing that folder if the batch is
replayed after a failure.  The current result is, per key, the row of the
highest batch.  Together with the checkpointed offsets and state this
gives exactly-once results across stops and restarts.
"""
