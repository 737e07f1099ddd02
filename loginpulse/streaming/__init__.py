"""Structured Streaming jobs: cleaning, window stats and dashboard rollups.

Each ``start_*`` function builds and starts one streaming query from a
:class:`~loginpulse.sources.topics.TopicSource` to a sink, with its own
checkpoint folder, and returns the ``StreamingQuery``.  Sources are Kafka or
folders of Parquet files in Kafka's row schema; sinks are Kafka, Parquet
folders, or tables rewritten idempotently per micro-batch.
"""
