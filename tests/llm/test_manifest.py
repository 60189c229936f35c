"""Manifests against trees that are built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wellspring.llm.manifest import fold, prove_records, record_digest

from .conftest import odd_rows, prose


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of digests, and each one's sibling digests level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(places):
            start = place - place % 8
            proofs[n].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])))
        nodes = [sha("".join(nodes[at:at + 8])) for at in range(0, len(nodes), 8)]
        places = [place // 8 for place in places]
    return (nodes or [None])[0], proofs


def plain(rows):
    """``rows`` of (group, key, leaf)."""
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = [tree([leaf for _, _, leaf in sorted(groups[g])]) for g in order]
    root, above = tree([r for r, _ in built])
    return sorted(((key if has else None), leaf, subroot, root, tuple(own + up))
                  for g, (subroot, proofs), up in zip(order, built, above)
                  for (has, key, leaf), own in zip(sorted(groups[g]), proofs)), root


def by_text(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 8, None: 1}, {"en": 4200, "é": 513, "z": 512, "": 65, None: 3},
                                   {f"g{n}": 1 + n % 3 for n in range(70)}])
def test_matches_plain_trees(spark, sizes):
    rows = [(g, n * 7 - 20, sha(f"{g} {n}")) for g, size in sizes.items() for n in range(size)]
    records = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(5)
    want, root = plain(rows)
    found = prove_records(records, "lang", "doc_id", "leaf").withColumn("folded", fold("leaf")).collect()
    assert by_text((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == by_text(want)
    assert {r.folded for r in found} == {root}


def test_odd_rows_and_changed_records(table):
    docs = table(odd_rows() + [(50 + i, prose(i, 20)) for i in range(20)])
    leaf = record_digest("doc_id", "source", "n_chars", "text")
    changed = record_digest("doc_id", "source", "n_chars", F.concat("text", F.lit(".")))
    records = docs.select("doc_id", "lang", "length", leaf.alias("leaf"), F.when(F.col("doc_id") == 6, changed).otherwise(leaf).alias("now"))
    found = prove_records(records, "lang", "doc_id", "leaf", "now", "length").withColumn("holds", fold("now") == F.col("root")).collect()
    assert len(found) == len(odd_rows()) + 20
    assert {r.doc_id for r in found if not r.holds} == {6} and {r.length for r in found} == {7}
    text = dict(odd_rows())[4]
    assert sha(f"1:4--{len(text)}:{text}") in {r.leaf for r in found}
    assert prove_records(records.limit(0), "lang", "doc_id", "leaf").count() == 0
