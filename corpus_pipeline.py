"""From raw documents to packed training sequences.

Five stages, each reading what the one before it kept: toxic documents go, then
exact copies, then all but one of each group of near copies, then documents
that hold benchmark passages; the rest is packed into sequences.

    PYTHONPATH=. python corpus_pipeline.py /data/tables /data/sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.llm.decontamination import drop_contaminated
from wellspring.llm.exact import drop_exact_duplicates
from wellspring.llm.near_duplicates import drop_near_duplicates
from wellspring.llm.packing import default_tokenizer, pack_documents
from wellspring.llm.tables import load, settle
from wellspring.llm.toxicity import drop_toxic, fit


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return drop_toxic(docs, fit(docs, load(spark, sf_dir, "labels")))


def exact_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space apart."""
    return drop_exact_duplicates(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenised documents' places in sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("exact deduplication", exact_deduplication),
    ("near deduplication", near_deduplication),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the packed pieces are returned."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    import sys

    from wellspring.session import build_session

    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
