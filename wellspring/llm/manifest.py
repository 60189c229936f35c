"""A Merkle manifest of a dataset: one root that vouches for every record.

Records are leaves of one tree per group, and the groups' roots are leaves of
the top tree.  Nodes are hashed over runs of neighbours.  Only every few levels
are stored; a proof needs the ones between, which are made anew inside each
aligned subtree from the stored nodes below it, put into the proofs and dropped.
A subtree has at most ``FAN_OUT ** STRIDE`` stored nodes, however large the
group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wellspring.llm.tables import settle

FAN_OUT = 8

#: Levels from one stored level to the next.
STRIDE = 3


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record's values: each ``-`` if null, else its UTF-8 bytes' count, ``:`` and itself."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place`` from 0 within ``tree``, and the tree's ``size``; no tree is sorted as a whole."""
    spread = settle(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-order")
    tree = W.partitionBy("tree")
    parts = spread.groupBy("tree", "part").count().select(
        "tree", "part", F.sum("count").over(tree).alias("size"),
        F.coalesce(F.sum("count").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    rank = F.row_number().over(W.partitionBy("tree", "part").orderBy(*order))
    return (spread.withColumn("rank", rank).join(parts, ["tree", "part"])
            .withColumn("place", F.col("start") + F.col("rank") - 1).drop("part", "start", "rank"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees of stored nodes: ``tree, at, size, nodes``, and the levels ``level0, level1, ...`` above them.

    Levels that the tree doesn't reach are null."""
    found = (nodes.groupBy("tree", F.expr(f"place div {FAN_OUT ** STRIDE}").alias("at"))
             .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "record"))).alias("nodes"))
             .withColumn("level0", F.col("nodes.digest")))
    for n in range(STRIDE):
        below = F.col(f"level{n}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN_OUT).cast("int"))
        above = F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(below, run * FAN_OUT + 1, FAN_OUT), ""), 256))
        found = found.withColumn(f"level{n + 1}", F.when(F.col("size") > FAN_OUT ** n, above))
    return found


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every ``STRIDE``-th level of all trees, from the leaves to the roots."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        top = F.coalesce(*[F.col(f"level{n}") for n in range(STRIDE, -1, -1)])
        levels.append(settle(_subtrees(levels[-1]).select(
            "tree", F.col("at").alias("place"), F.ceil(F.col("size") / FAN_OUT ** STRIDE).alias("size"),
            F.element_at(top, 1).alias("digest"), F.lit(None).cast(leaves.schema["record"].dataType).alias("record")), "manifest"))
    return levels


def _siblings(n: int, place: Column) -> Column:
    """The digests left and right of a node's ancestor among ``level<n>``, within its run."""
    level, own = F.col(f"level{n}"), F.floor(place % FAN_OUT ** STRIDE / FAN_OUT ** n).cast("int")
    first = own - own % FAN_OUT
    return F.struct(F.array_join(F.slice(level, first + 1, own - first), "").alias("left"),
                    F.array_join(F.slice(level, own + 2, first + FAN_OUT - own - 1), "").alias("right"))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extend the trees' proofs ``tree, subroot, root, proof`` down to their leaves."""
    above = above.withColumn("at", F.lit(0).cast("long"))
    for stored in reversed(levels[:-1] or levels):
        def prove(node: Column) -> Column:
            own = F.filter(F.array(*[F.when(F.col("size") > FAN_OUT ** n, _siblings(n, node["place"])) for n in range(STRIDE)]),
                           lambda pair: pair.isNotNull())
            return F.struct(node["place"].alias("at"), node["digest"].alias("digest"), node["record"].alias("record"),
                            F.concat(own, F.col("proof")).alias("proof"))
        above = (_subtrees(stored).join(above.select("tree", "at", "subroot", "root", "proof"), ["tree", "at"])
                 .select("tree", "subroot", "root", F.transform("nodes", prove).alias("nodes"))
                 .select("tree", "subroot", "root", F.inline("nodes")))
    return above


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, pair: F.sha2(F.concat(pair["left"], node, pair["right"]), 256))


def prove_records(records: DataFrame, group: str, key: str, leaf: str, *also: str) -> DataFrame:
    """A proof for every record: ``key, leaf, also..., subroot, root, proof``.

    ``records`` should be slim.  It has one row per record, with its ``leaf``
    digest (see ``record_digest``).  Per ``group``, leaves ascend by ``key``, nulls
    first, then by digest.  While a tree has several nodes, every ``FAN_OUT``
    neighbours become the SHA-256 of their digests' hex text, a last run of fewer
    as well.  A single leaf is its tree's root.  The groups' roots, the null
    group's first and the others in the order of their UTF-8 bytes, form the top
    tree in the same way.  ``proof`` lists the digests to the left and right of
    the record's node, level by level up to ``root``.

    Repeated keys and records are leaves of their own.  An empty table has no
    root and gives no rows.
    """
    names = [f"value{n}" for n in range(len(also))]
    leaves = settle(records.select(
        F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string"))).alias("tree"),
        F.col(leaf).alias("digest"), F.col(key).alias("key"),
        F.struct(F.col(key).alias("key"), *[F.col(c).alias(n) for c, n in zip(also, names)]).alias("record")), "manifest-records")
    levels = _stored_levels(settle(_numbered(leaves, "key", "digest").drop("key"), "manifest-leaves"))
    trees = levels[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("record"), F.col("tree").alias("key"))
    top = _stored_levels(settle(_numbered(trees, "key").drop("key"), "manifest-groups"))
    no_proof = F.array().cast("array<struct<left: string, right: string>>")
    root = top[-1].select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_proof.alias("proof"))
    groups = _proofs(top, root).select("record.tree", F.col("digest").alias("subroot"), "root", "proof")
    return _proofs(levels, groups).select(
        F.col("record.key").alias(key), F.col("digest").alias(leaf), *[F.col(f"record.{n}").alias(c) for c, n in zip(also, names)],
        "subroot", "root", "proof")
