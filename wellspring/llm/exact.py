"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition reduces its documents to a run: its distinct digests,
each with the smallest document id and the number of rows.  Runs are merged
several at a time in rounds, like the levels of a tree, so a digest never has
more rows to merge in one place than runs that meet there, however many
copies a text has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.tables import load, one_of_each, row_key, settle

FAN_IN = 16

#: White space runs that are not yet a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: The same result by plain grouping.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text_col: str = "text"):
    """SHA-256 of a text in which every run of white space is one space."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.sha2(F.regexp_replace(text, UNEVEN_SPACE, " "), 256)


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge ``run, digest, keep_id, group_size`` rows until one run is left.

    Every round brings ``fan_in`` neighbouring runs together in the order of
    their digests and ids.  One pass over that order keeps the first row of
    each digest, its smallest id, with the digest's summed size.  At most
    ``fan_in`` rows of a digest meet.
    """
    same = Window.partitionBy("run", "digest").orderBy(F.asc_nulls_last("keep_id"))
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    while True:
        n_runs = -(-n_runs // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .select("run", "digest", "keep_id", F.sum("group_size").over(every).alias("group_size"),
                        F.row_number().over(same).alias("place"))
                .where("place = 1").drop("place"))
        if n_runs <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after white space runs became
    single spaces; null counts as empty.  Of equal texts the smallest id
    stays.  Rows that repeat an id count as rows of their group and stay or go
    together.  A row without an id stays only if its text has no row with one,
    in which case ``keep_id`` is null.  Other columns are ignored.
    """
    digests = settle(docs.select(
        F.col(id_col).alias("doc_id"), F.unhex(text_digest(text_col)).alias("digest"),
        F.spark_partition_id().alias("run")), "digests")
    first = (digests.groupBy("run", "digest")
             .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    last_run = digests.agg(F.max("run")).first()[0] or 0
    groups = merge_runs(first, last_run + 1, fan_in).where("group_size > 1")
    return (digests.join(groups.withColumnRenamed("digest", "shared"), F.col("digest") == F.col("shared"), "left")
            .select("doc_id",
                    F.when(F.col("shared").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("shared").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group."""
    return exact_duplicates(load(spark, base_dir, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    It is one with the smallest id, or without an id if none has one.
    """
    found = exact_duplicates(docs.select(row_key().alias("key"), "text"), id_col="key")
    return one_of_each(docs, found.where("group_size > 1").select(F.col("doc_id").alias("key"), "kept"))
