"""The sample's size, its lean towards the target, and the top rows against sorting."""

import random

from wellspring.llm.resampling import resample, top

from .conftest import odd_rows, prose


def test_top_matches_sorting(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 10) ** 3 for _ in range(2000)] + [5.0] * 50
    drawn = spark.createDataFrame(list(enumerate(values)), "doc_id long, draw double")
    for size in (1, 7, 900, 2050):
        least = sorted(values, reverse=True)[size - 1]
        assert sorted(r.draw for r in top(drawn, size).collect()) == sorted(v for v in values if v >= least)
    assert top(drawn, 0).count() == 0


def test_top_of_a_tight_cluster_between_outliers(spark):
    values = [-1e12, -50.0, *(1 + n * 1e-9 for n in range(500)), 70.0, 1e12]
    drawn = spark.createDataFrame(list(enumerate(values)), "doc_id long, draw double")
    for size in (1, 3, 200, 502, 504):
        assert sorted(r.draw for r in top(drawn, size).collect()) == sorted(values)[-size:]


def test_sample_leans_towards_the_target(table, spark):
    good = [(i, prose(i, 60, 50)) for i in range(200)]
    junk = [(1000 + i, " ".join(["zz%%", "buy!!", f"n{i % 5}"] * 20)) for i in range(100)]
    target = spark.createDataFrame([(i,) for i in range(0, 200, 4)], "doc_id long")
    kept = {r.doc_id for r in resample(table(good + junk), target, 2 / 3).collect()}
    assert len(kept) == 200
    assert sum(i < 1000 for i in kept) >= 195


def test_odd_rows(table, spark):
    target = spark.createDataFrame([(6,)], "doc_id long")
    assert resample(table(odd_rows()), target, 1.0).count() == len(odd_rows())
    assert resample(table([]), target, 0.5).count() == 0
