"""Jobs that apply one operator to a whole table of a folder.

Each takes the session and the folder that holds the tables, and returns one row
per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginpulse.llm import collocations, exact_copies, mixing, near_copies, packing, page_text, quality_rules, repeats, secrets, text_probability, url_rules
from loginpulse.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder ``TOKENIZER_DIR``, which all workers must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text.extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    groups = exact_copies.copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages that occur elsewhere too."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and its number of links."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    verdicts = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to the target weights of domains, languages and sources, twice at most."""
    docs = mixing.with_domain(read_table(spark, tables_dir, "documents"))
    drawn = mixing.mix(docs, mixing.LEVELS, mixing.WEIGHTS, budget_share=1.0, max_epochs=2)
    return drawn.select("doc_id", "domain", "lang", "source", "epoch")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule that decides on every page."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur 100 times or more."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document; a seventh of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_probability.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
