"""Runnable upload jobs over the raw tables in ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import files as FL
from ..session import run_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table

VALIDATION_SCHEMA = ("file_id BIGINT, filename STRING, ext STRING, size_bytes BIGINT, "
                     "accepted BOOLEAN, reason STRING")


def _uploads(spark, base_dir):
    return read_table(spark, base_dir, "uploads")


def validate_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every upload; write the rejected files with reasons."""
    out_dir = out_dir or run_dir(spark, "validate_files")
    v = FL.validate_files(_uploads(spark, base_dir))
    write_table(v, os.path.join(out_dir, "validation"))
    stored = spark.read.schema(VALIDATION_SCHEMA).parquet(os.path.join(out_dir, "validation"))
    write_table(stored.where(~F.col("accepted")), os.path.join(out_dir, "rejects"))
    return stored


def profile_txt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count and first lines of every accepted TXT upload."""
    return FL.profile_txt(_uploads(spark, base_dir))


def profile_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header, record count and first records of every accepted CSV upload."""
    return FL.profile_csv(_uploads(spark, base_dir))


def extract_file_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One analysable text per upload, or the reason there is none."""
    return FL.extract_file_text(_uploads(spark, base_dir))
