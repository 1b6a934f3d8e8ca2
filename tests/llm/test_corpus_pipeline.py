"""Every stage of the corpus pipeline on rows made up for the tests: null, empty, repeated, and with clashing columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from budgetlens.llm import jobs, packing
from budgetlens.session import new_work_dir

RANDOM = np.random.default_rng(9)
WORDS = "the of and river house green morning letter window quiet people under along bright water story".split()


@pytest.fixture(scope="module")
def folder(spark):
    """Good texts are varied; poor ones repeat a sign.  Columns carry the names that stages work with."""
    good = [" ".join(RANDOM.choice(WORDS, 90)) for _ in range(60)]
    rows = [(i, text if i % 3 else "### " * 90) for i, text in enumerate(good)]
    rows += [(100 + i, good[1]) for i in range(4)] + [(200, None), (201, ""), (None, good[2]), (4, good[4]), (4, good[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({name: F.lit("own") for name in ("score", "_count", "length", "root", "kept", "label", "offset")})
    path = new_work_dir(spark, "corpus")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_rows_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        after = stage(spark, docs, folder).cache()
        if name != "packing":
            assert after.columns == docs.columns and after.where("score <> 'own' or root <> 'own'").isEmpty()
            assert 0 < after.count() <= docs.count()
            docs = after
        else:
            assert {r["doc_id"] for r in after.collect()} == {r["doc_id"] for r in docs.collect()}
            packed = jobs.packed_documents(spark, docs, keep_tokens=True)
            sizes = {r["sequence_id"]: len(r["token_ids"]) // 4 for r in packing.sequences(packed).collect()}
            assert sum(sizes.values()) == after.agg(F.sum("length")).first()[0] and max(sizes.values()) <= 4096
    kept = [r["doc_id"] for r in docs.collect()]
    assert sorted(i for i in kept if i is not None) == [i for i in range(60) if i % 3] and kept.count(None) == 1
