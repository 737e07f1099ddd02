"""Reading and writing topics and tables.

A topic is read either from Kafka or from a folder of Parquet files that hold
Kafka's row schema (``loginpulse.schemas.ENVELOPE``).  Both give the same
DataFrame, batch or streaming, so every operator runs unchanged on a broker or
on an archived dump.
"""

from loginpulse.sources.tables import read_table, table_path
from loginpulse.sources.workspace import job_folder, shared_checkpoint_root

__all__ = [
    "job_folder",
    "read_table",
    "shared_checkpoint_root",
    "table_path",
]
