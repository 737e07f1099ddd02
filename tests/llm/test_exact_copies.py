import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loginpulse.llm.exact_copies import copy_groups, drop_copies
from tests.llm.helpers import documents

TEXTS = ["a", "b", "a", None, "", "a ", "é" * 50_000, "é" * 50_000, "A"]


def test_largest_id_of_equal_texts_stays(spark):
    got = {row.doc_id: row for row in copy_groups(documents(spark, TEXTS)).collect()}
    groups = {}
    for i, text in enumerate(TEXTS, 1):
        groups.setdefault(text or "", []).append(i)
    for i, text in enumerate(TEXTS, 1):
        group = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(group), len(group), i == max(group), digest)


def test_one_row_stays_for_each_text_with_all_columns(spark):
    docs = documents(spark, TEXTS)
    kept = drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 5, 6, 8, 9]
    assert kept.exceptAll(docs).count() == 0


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.text) for row in drop_copies(docs).collect()) == [(0, "b"), (1, "a")]
    rows = copy_groups(docs).collect()
    assert sorted((row.doc_id or 0, row.group_size, row.kept) for row in rows) == [
        (0, 2, True), (0, 2, True), (0, 3, False), (1, 3, True), (1, 3, True),
    ]


def test_texts_that_share_a_digest_are_never_merged(spark):
    docs = documents(spark, ["ab", "cd"])
    with pytest.raises(PySparkException, match="share a digest"):
        copy_groups(docs, digest=lambda text: F.length(text).cast("string")).collect()


def test_a_hot_text_meets_in_few_rows(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    assert drop_copies(docs).count() == 20_001
    assert copy_groups(docs).where("group_size = 10000").count() == 10_000


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert copy_groups(docs).count() == drop_copies(docs).count() == 0
