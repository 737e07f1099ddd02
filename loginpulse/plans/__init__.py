"""Ready-made jobs over a folder of topic tables.

Each public function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``login_topic.parquet``, ``clean_topic.parquet``, ``stats_topic.parquet`` and
``us_states.parquet`` (topic dumps in Kafka's row schema plus the state
dimension), and returns a DataFrame.  Batch jobs stay lazy; streaming jobs run
to completion over what the topic holds and return a batch read of their
output.
"""
