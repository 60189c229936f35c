"""Sharding by rendezvous hashing of stable record keys.

A record goes to the shard that wins a draw seeded by the record's key and the
shard's number, with odds in proportion to the shard's weight.  Adding a shard
changes no other draw, so the only records that move are those the new shard
wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wellspring.llm.tables import load, parts_for, settle

BLOCK_ROWS = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard from 0 to ``len(weights) - 1`` that wins ``key``."""
    draws = []
    for shard, weight in enumerate(weights):
        # 53 hash bits as a number between 0 and 1, both excluded.
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        draws.append(F.struct((F.lit(float(weight)) / -F.log(chance)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_records(records: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None,
                  key_col: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard``, a gapless ``slot`` from 0 within it, and ``grown_shard``.

    ``weights`` holds one positive weight per shard.  ``grown_shard`` is where
    the record goes under the weights ``grown`` (null without them).  Records
    should be slim: digests or paths, not texts.  Repeated keys share a shard
    and get slots of their own; records with a null key all share the shard of
    the null key.  Slots are numbered inside blocks of about ``block_rows``
    records, behind the blocks before them, so no shard has to be sorted as a
    whole.
    """
    blocks = parts_for(records.count(), block_rows)
    columns = [F.col(f"`{c}`") for c in records.columns if c not in ("shard", "slot", "grown_shard")]
    placed = settle(records.select(
        *columns, rendezvous_shard(F.col(key_col), weights).alias("shard"),
        (rendezvous_shard(F.col(key_col), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("_block")), "shards")
    before = W.partitionBy("shard").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_block").count()
              .select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    rank = F.row_number().over(W.partitionBy("shard", "_block").orderBy(key_col))
    return (placed.withColumn("_rank", rank).join(starts, ["shard", "_block"])
            .select(*columns, "shard", (F.col("_start") + F.col("_rank") - 1).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard among 16 equal ones and among 17.

    ``size`` is the text's UTF-8 bytes plus one; null texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    records = load(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_records(records, [1.0] * shards, [1.0] * (shards + 1))
