"""Runnable roster jobs over the raw tables in ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import roster as R
from ..session import run_dir
from ..sources.sinks import write_table
from ..sources.tables import SCHEMAS, read_table


def check_roster_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staff row with a flag for a malformed or missing email."""
    return R.check_roster_emails(read_table(spark, base_dir, "staff"))


def lookup_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each upload's uploader email resolved to roster users."""
    return R.lookup_users(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "staff"))


def taken_usernames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up usernames flagged taken when the roster already has them."""
    return R.taken_usernames(read_table(spark, base_dir, "account_requests"),
                             read_table(spark, base_dir, "staff"))


def enforce_user_links(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report orphaned fact rows and write every fact table without them."""
    out_dir = out_dir or run_dir(spark, "enforce_user_links")
    staff = read_table(spark, base_dir, "staff")
    facts = {name: read_table(spark, base_dir, name) for name in R.FACT_TABLES}
    for name, df in facts.items():
        write_table(R.linked_facts(df, staff), os.path.join(out_dir, name))
    return R.orphaned_facts(facts, staff)


OUTCOME_SCHEMA = "request_id BIGINT, kind STRING, accepted BOOLEAN, reason STRING"


def apply_account_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the requests; write the new roster snapshot and the rejected
    requests; return every request's outcome."""
    out_dir = out_dir or run_dir(spark, "apply_account_requests")
    outcomes, roster = R.apply_account_requests(read_table(spark, base_dir, "staff"),
                                                read_table(spark, base_dir, "account_requests"))
    write_table(outcomes, os.path.join(out_dir, "outcomes"))
    stored = spark.read.schema(OUTCOME_SCHEMA).parquet(os.path.join(out_dir, "outcomes"))
    write_table(stored.where(~F.col("accepted")), os.path.join(out_dir, "rejected"))
    write_table(roster, os.path.join(out_dir, "staff"))
    return stored


def read_roster(spark: SparkSession, out_dir: str) -> DataFrame:
    """The roster snapshot written by ``apply_account_requests`` into ``out_dir``."""
    return spark.read.schema(SCHEMAS["staff"]).parquet(os.path.join(out_dir, "staff"))
