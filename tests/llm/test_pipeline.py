"""The whole pipeline on a small made-up table."""

import os

import corpus_pipeline

from .conftest import prose


def test_each_stage_takes_effect(spark, table, tmp_path):
    rows = [(i, prose(i, 60)) for i in range(200)]
    insults = [(300 + i, prose(300 + i, 30) + " zogwit " + prose(600 + i, 30)) for i in range(40)]  # an invented insult
    leak = prose(1000, 15)
    rows += insults + [(400, prose(1, 60)), (401, prose(2, 60) + " end"), (402, prose(3, 40) + " " + leak), (403, None)]
    base = str(tmp_path)
    table(rows).write.parquet(os.path.join(base, "documents.parquet"))
    spark.createDataFrame([(i, int(300 <= i < 340)) for i, _ in rows[:230]], "doc_id long, toxic int").write.parquet(
        os.path.join(base, "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(base, "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, base).collect()}
    assert kept == {*range(200), 403}
