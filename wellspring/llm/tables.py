"""Reading document tables, written intermediate results and group counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.session import run_dir
from wellspring.sources.tables import table_path


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``base_dir``, with the schema it was stored with."""
    return spark.read.parquet(table_path(base_dir, name))


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return it read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few tasks and not the whole job, and results that are
    used twice are computed once.  The folder goes when the session ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm-{job}")
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """Bytes of all texts: what group and bucket counts are derived from."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def parts_for(amount: int, per_part: int) -> int:
    """How many parts hold ``amount`` when each takes about ``per_part``."""
    return max(1, -(-amount // per_part))


def row_key() -> Column:
    """Tells document rows apart by id and text, and sorts them by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key"))


def one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``found`` (``key, kept``) doesn't keep.

    Keys are those of ``row_key``.  Rows that share a kept one have the same id
    and text, and one of them stays.  Rows that ``found`` doesn't name stay.
    """
    marks = settle(found.groupBy("key.doc_id", "key.text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
                   .where("NOT kept OR n > 1").toDF("marked_id", "marked_key", "stays", "n_rows"), "dropped")
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("text") == F.col("marked_key"))
    others, repeated = docs.join(marks, same, "left_anti"), marks.where("stays")
    if repeated.isEmpty():
        return others
    return others.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
