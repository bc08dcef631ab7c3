"""Streaming jobs that update tables as files arrive. Each returns its running ``StreamingQuery``.

Results are independent of batch boundaries and restarts: Spark retries incomplete batches, and
every write here is idempotent. Results are based on local event time, never on processing time.
"""
