"""Exact deduplication that no group of copies can slow down.

Copies are combined in three steps, each of which compares whole texts and not
only their digests: every input partition merges its own copies (the partial
aggregation of the first step), the survivors meet in salted digest groups, and
the winners of all salts meet once per text.  A text that makes up a third of
the corpus therefore reaches the last step as a few rows.  Its documents learn
their winner by digest and salt, so they too are spread over many tasks.

Texts are equal when all their characters are; null counts as the empty text.
The largest id of a group stays.  A null id never wins against another id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group of copies is spread over so many tasks at most.
SALTS = 64


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def _merge_copies(rows: DataFrame, merge) -> DataFrame:
    """One row per ``_text`` of ``rows``, which has a ``_salt``; ``merge(first)`` gives
    the aggregates of a step, which must combine with themselves.  ``_salts`` lists
    the salts that the text occurs with."""
    by_salt = rows.groupBy("_digest", "_salt", "_text").agg(*merge(True))
    return by_salt.groupBy("_digest", "_text").agg(*merge(False), F.collect_set("_salt").alias("_salts"))


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, digest=sha256, salts: int = SALTS
) -> DataFrame:
    """Say for every row which document of its copies stays.

    Returns one row per input row: the id, ``keep_id`` (largest id among equal
    texts), ``group_size`` (rows with this text, itself included), ``kept`` and
    ``digest``.  Rows that repeat an id with the same text share one answer.
    ``digest`` may be any function of the text; should two different texts ever
    share a digest, the job fails with a clear error and mixes nothing up.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The salt follows from the row alone, so that both uses of the rows agree on it.
    salt = F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int")
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), digest(text).alias("_digest"), salt.alias("_salt"))

    def merge(first: bool):
        count = F.count(F.lit(1)) if first else F.sum("_n")
        return F.max("_id" if first else "_keep").alias("_keep"), count.alias("_n")

    winners = (
        _merge_copies(rows, merge)
        .groupBy("_digest")
        .agg(F.max("_keep").alias("_keep"), F.max("_n").alias("_n"), F.max("_salts").alias("_salts"), F.count(F.lit(1)).alias("_texts"))
        .select(
            F.col("_digest").alias("_group"),
            F.explode("_salts").alias("_part"),
            "_keep",
            F.when(F.col("_texts") == 1, F.col("_n"))
            .otherwise(F.raise_error(F.lit("Different texts share a digest; use a stronger one")).cast("bigint"))
            .alias("_n"),
        )
    )
    same = (F.col("_digest") == F.col("_group")) & (F.col("_salt") == F.col("_part"))
    return rows.select("_id", "_digest", "_salt").join(winners, same).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_n").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_digest").alias("digest"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row for each text: the one with the largest id.

    All columns come through unchanged.  If that id is repeated with the same
    text, one of its rows stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != text_col], docs[text_col].isNull().alias("_no_text")).alias(
            "_row"
        ),
        F.col(id_col).alias("_id"),
        text.alias("_text"),
        sha256(text).alias("_digest"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt"),
    )

    def merge(first: bool):
        # In a struct, a null id still orders a row; alone it would drop it.
        return F.max_by("_row", F.struct("_id")).alias("_row"), F.max("_id").alias("_id")

    kept = _merge_copies(rows, merge)
    return kept.select(
        *[
            F.when(~F.col("_row._no_text"), F.col("_text")).alias(c) if c == text_col else F.col("_row")[c].alias(c)
            for c in docs.columns
        ]
    )
