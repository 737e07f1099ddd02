"""Login-event analytics on Apache Spark.

Login messages arrive on three topics: raw logins, cleaned logins and
per-window statistics.  This package decodes those topics (from Kafka or from
folders of Parquet files in Kafka's row schema), cleans the logins, counts
distinct users and devices per region in watermarked sliding windows, and rolls
the counts into the tables a live dashboard reads.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark built-ins, shared by batch
replays and Structured Streaming jobs.
"""

__version__ = "0.1.0"
