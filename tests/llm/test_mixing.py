import pytest
from pyspark.sql import functions as F

from loginpulse.llm.mixing import count_tokens, leaf_budgets, mix
from tests.llm.helpers import documents, prose


def shares(spark, leaves, weights, budget, epochs=1):
    table = spark.createDataFrame(leaves, "_l0 string, _l1 string, tokens long")
    return {(row._l0, row._l1): round(row.budget, 6) for row in leaf_budgets(table, 2, weights, budget, epochs).collect()}


def test_budget_follows_weights(spark):
    leaves = [("a", "x", 1000), ("a", "y", 1000), ("b", "z", 1000)]
    assert shares(spark, leaves, {"a": 1, "b": 3, "a/x": 4}, 100) == {("a", "x"): 20, ("a", "y"): 5, ("b", "z"): 75}


def test_siblings_take_a_shortage_before_others(spark):
    leaves = [("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)]
    assert shares(spark, leaves, {}, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    leaves = [("a", "x", 10), ("a", "y", 20), ("b", "z", 1000)]
    assert shares(spark, leaves, {}, 200) == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 170}


def test_zero_weights_and_too_large_budgets(spark):
    leaves = [("a", "x", 10), ("a", "y", 20), ("b", "z", 30)]
    assert shares(spark, leaves, {"b": 0}, 25) == {("a", "x"): 10, ("a", "y"): 15, ("b", "z"): 0}
    assert shares(spark, leaves, {}, 10_000, 2) == {("a", "x"): 20, ("a", "y"): 40, ("b", "z"): 60}


@pytest.mark.parametrize("epochs", [1, 3])
def test_leaves_fill_their_budgets(spark, epochs):
    docs = documents(spark, [prose(i, 10 + i % 40) for i in range(1200)]).drop("epoch")
    drawn = mix(docs, ["source"], {"src0": 5}, budget_share=0.5, max_epochs=epochs)
    total = docs.agg(F.sum(count_tokens(F.col("text")))).first()[0]
    rows = drawn.groupBy("source").agg(F.sum(count_tokens(F.col("text"))).alias("n")).collect()
    sizes = {row.source: row.n for row in rows}
    least = docs.groupBy("source").agg(F.sum(count_tokens(F.col("text"))).alias("n")).where("source = 'src0'").first().n
    goal = min(least * epochs, total * 0.5 * 5 / 8)
    assert goal - 50 <= sizes["src0"] <= goal
    assert total * 0.5 - 200 <= sum(sizes.values()) <= total * 0.5
    assert drawn.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0


def test_whole_budget_takes_every_document_and_seeds_differ(spark):
    docs = documents(spark, [None, "", "a b", "c", "c"]).drop("epoch")
    assert mix(docs, ["lang", "source"], {}).count() == 5
    many = documents(spark, [prose(i, 20) for i in range(100)]).drop("epoch")
    picks = [{row.doc_id for row in mix(many, ["lang"], {}, budget_share=0.5, seed=seed).collect()} for seed in (1, 1, 2)]
    assert picks[0] == picks[1] != picks[2]


def test_empty_table(spark):
    assert mix(documents(spark, ["a"]).drop("epoch").limit(0), ["lang", "source"], {}).count() == 0


def test_a_column_named_epoch_is_replaced(spark):
    docs = documents(spark, ["a b"])
    assert "epoch" in docs.columns and [row.epoch for row in mix(docs, ["lang"], {}).collect()] == [0]
