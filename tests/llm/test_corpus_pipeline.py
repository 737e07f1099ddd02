import os

import corpus_pipeline
from tests.llm.helpers import documents, prose


def test_stages_keep_clean_documents_once(spark, tmp_path):
    texts = [prose(seed) for seed in range(30)]
    junk = [None, "", "short", " ".join(word + "###" for word in texts[0].split())]
    near = texts[3] + " end"
    docs = documents(spark, [*texts, *junk, texts[1], near])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        docs.write.parquet(str(tmp_path / name))
        columns, docs = docs.columns, spark.read.parquet(str(tmp_path / name))
        assert columns == documents(spark, []).columns
        kept[name] = {row.doc_id for row in docs.collect()}
    good = set(range(1, 31))
    assert kept["quality rules"] == good | {35, 36}
    assert kept["exact copies"] == good - {2} | {35, 36}
    assert kept["near copies"] == good - {2} | {35}
    assert kept["source mixture"] < kept["near copies"] and len(kept["source mixture"]) >= 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {row.doc_id for row in packed.collect()} == kept["source mixture"]


def test_whole_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and os.environ["TOKENIZER_DIR"]
