"""A trie of conversation prefixes: where conversations part, and what sharing their turns saves.

A node is a sequence of first turns; its members are the conversations that
start with it.  One grouping of the turns finds all nodes.  The figures of whole
subtrees come from peeling conversations from their ends: turns that no other
conversation shares are stripped at once, what is left of each conversation
meets those that end or part at the same node, and the nodes merged there are
peeled in turn until only the root is left.  A stretch of turns with the same
members has nothing to merge, so it goes in one step, and the number of rounds
is the largest number of partings on one path, not the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wellspring.llm.tables import settle

NODE = ["depth", "key1", "key2"]

#: Conversations are listed in ranges of ids of this many bits.
RANGE_BITS = 12


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix: the node, the one above it, the last turn's words, whether it ends there.

    A prefix is known by the XOR of its turns' hashes, each taken with the turn's
    place; leaving out the last turn's gives the prefix before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("text1"),
        F.xxhash64(text, F.lit("second"), role).alias("text2"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "text1", "text2")
    placed = (slim.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("depth").over(order).isNull())
              .withColumn("own1", F.xxhash64("depth", "text1", "text2")).withColumn("own2", F.xxhash64("text2", "depth", "text1")))
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    found = placed.select("conv_id", F.col("depth").cast("long").alias("depth"), "words", "ends", "own1", "own2",
                          F.bit_xor("own1").over(so_far).alias("key1"), F.bit_xor("own2").over(so_far).alias("key2"))
    found = settle(found.select("conv_id", *NODE, F.col("key1").bitwiseXOR(F.col("own1")).alias("up1"),
                                F.col("key2").bitwiseXOR(F.col("own2")).alias("up2"), "words", "ends"), "prefixes")
    roots = found.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        roots = roots.unionByName(ids.join(roots, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    zero = F.lit(0).cast("long")
    return found.unionByName(roots.select("conv_id", *[zero.alias(c) for c in (*NODE, "up1", "up2", "words")], "ends"))


def _digest_of_ends(prefixes: DataFrame, shared: DataFrame) -> DataFrame:
    """Per shared node, the digest of its ended conversations' ids; ids are hashed in order as they pass by."""
    lists = (prefixes.where("ends").join(shared.select(*NODE), NODE, "left_semi")
             .groupBy(*NODE, F.shiftright("conv_id", RANGE_BITS).alias("range"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if own != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if state else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in done], kind) for n, kind in enumerate(kinds)], [*NODE, "ends_sha256"])

    return (lists.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(digest, "depth long, key1 long, key2 long, ends_sha256 string"))


def _peel(nodes: DataFrame) -> DataFrame:
    """Per stretch of shared nodes with the same members: ``conv_id, n_convs, children, leaves, below``.

    ``children`` and ``below``, the savings, are those under its last node."""
    up = [F.col("parent_conv_id").alias("conv_id"), F.col("parent_convs").alias("n_convs")]
    stretch = ["conv_id", "n_convs"]
    parted = F.col("parent_convs").isNull() | (F.col("parent_convs") > F.col("n_convs"))
    stretches = (nodes.where("n_convs > 1").groupBy(*stretch)
                 .agg(F.sum("saved").alias("saved"), F.max(F.when(parted, F.struct("parent_conv_id", "parent_convs"))).alias("up"))
                 .select(*stretch, "saved", "up.*"))
    tails = nodes.where("n_convs = 1 AND parent_convs > 1").groupBy(*up).agg(F.count("*").alias("tails"))
    merging = stretches.where("parent_convs IS NOT NULL").groupBy(*up).agg(F.count("*").alias("waiting"))
    left = (stretches.join(tails, stretch, "left").join(merging, stretch, "left").na.fill(0, ["tails", "waiting"])
            .withColumn("children", F.col("tails") + F.col("waiting"))
            .withColumn("leaves", F.greatest("tails", F.when(F.col("children") == 0, 1).otherwise(0)).cast("long"))
            .withColumn("below", F.lit(0).cast("long")).drop("tails"))
    peeled = None
    while True:
        left = settle(left, "peeling")
        ends = left.where("waiting = 0")
        peeled = ends if peeled is None else peeled.unionByName(ends)
        left = left.where("waiting > 0")
        if left.isEmpty():
            return peeled.select(*stretch, "children", "leaves", "below")
        met = ends.groupBy(*up).agg(F.count("*").alias("merged"), F.sum("leaves").alias("more_leaves"),
                                    F.sum(F.col("saved") + F.col("below")).alias("more_below"))
        left = (left.join(met, stretch, "left").na.fill(0, ["merged", "more_leaves", "more_below"])
                .withColumn("waiting", F.col("waiting") - F.col("merged")).withColumn("leaves", F.col("leaves") + F.col("more_leaves"))
                .withColumn("below", F.col("below") + F.col("more_below")).drop("merged", "more_leaves", "more_below"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    null first.  Null roles and texts are empty ones.  ``conversations`` may name
    further conversations, which have no turns.  Columns: ``conv_id``, the
    smallest member; ``depth``, the number of turns; ``parent_conv_id``, the
    parent node's ``conv_id`` (null for the root); ``n_convs``, the members;
    ``n_children``; ``n_leaves``, nodes of the subtree without children;
    ``saved_tokens``, the words that needn't be stored or computed again if the
    subtree's turns are shared; ``ends_sha256``, the SHA-256 of the ids, ascending
    and joined by commas, of the conversations that end at the node.

    Repeated rows are turns of their own, and turns that share a number keep one
    order whatever order they come in.  Rows without a ``conv_id`` belong to no
    conversation and are left out.  Without any conversation there is no node.
    """
    prefixes = _prefixes(turns, conversations)
    found = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("up1").alias("up1"),
        F.max("up2").alias("up2"), F.count_if("ends").alias("n_ends"))
    found = settle(found, "trie-nodes")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"))
    nodes = settle(found.join(parents, ["depth", "up1", "up2"], "left").drop("up1", "up2")
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "trie-links")

    def result(rows: DataFrame, children: Column, leaves: Column, saved: Column, ends: Column) -> DataFrame:
        return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", children.cast("long").alias("n_children"),
                           leaves.cast("long").alias("n_leaves"), saved.cast("long").alias("saved_tokens"), ends.alias("ends_sha256"))

    ends_here = F.col("n_ends") > 0
    tails = result(nodes.where("n_convs = 1"), 1 - F.col("n_ends"), F.lit(1), F.lit(0),
                   F.sha2(F.when(ends_here, F.col("conv_id").cast("string")).otherwise(""), 256))
    shared = nodes.where("n_convs > 1")
    from_end = W.partitionBy("conv_id", "n_convs").orderBy(F.desc("depth"))
    rows = (shared.withColumn("stretch_saved", F.sum("saved").over(from_end)).withColumn("from_end", F.row_number().over(from_end))
            .join(_peel(nodes), ["conv_id", "n_convs"]).join(_digest_of_ends(prefixes, shared.where(ends_here)), NODE, "left"))
    return tails.unionByName(result(
        rows, F.when(F.col("from_end") == 1, F.col("children")).otherwise(1), F.col("leaves"), F.col("below") + F.col("stretch_saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
