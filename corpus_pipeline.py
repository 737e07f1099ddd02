"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of tables.  All but the last return
documents with their columns unchanged; the last returns the place and token ids
of every piece of text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginpulse.llm import exact_copies, mixing, near_copies, packing, quality_rules
from loginpulse.llm.jobs import tokenizer_file
from loginpulse.llm.shared_tables import saved
from loginpulse.sources.tables import read_table

#: Share of the remaining tokens that the mixture takes, so that weights can take effect without repeats.
MIXTURE_SHARE = 0.9


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the target proportions of domains, languages and sources, each once at most."""
    whole = F.struct(*[docs[column] for column in docs.columns]).alias("document")
    rows = mixing.with_domain(docs.select(whole, "doc_id", "text", "lang", "source"))
    drawn = mixing.mix(rows, mixing.LEVELS, mixing.WEIGHTS, budget_share=MIXTURE_SHARE, max_epochs=1)
    return drawn.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
