"""Runnable jobs for people's rights over their data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import privacy as P
from ..session import run_dir
from ..sources.files import new_version, publish
from ..sources.sinks import write_table
from ..sources.tables import read_table, table_path

REPORT_SCHEMA = "user_id BIGINT, table_name STRING, n_rows BIGINT"


def erase_user_data(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    requests: DataFrame | None = None) -> DataFrame:
    """Write every table without the rows of people whose deletion was asked
    for, and report what was removed.

    The eight tables and the report become one version folder under ``out_dir``
    that counts only when all are written (see ``sources.files.latest_version``),
    so readers see all of a deletion or none.  Such a folder can be the next
    run's ``base_dir``; ``requests`` then names the requests, which aren't
    rewritten."""
    version = new_version(out_dir or run_dir(spark, "erase_user_data"))
    tables = {name: read_table(spark, base_dir, name) for name in P.TABLES}
    people = P.erased_people(tables["staff"], requests if requests is not None else read_table(spark, base_dir, "account_requests")).cache()
    keys = P.owned_keys(people, tables["journal_posts"])
    for name, table in tables.items():
        write_table(P.without_rows(table, keys[name]), table_path(version, name))
    report = os.path.join(version, "removed_rows")
    write_table(P.removed_rows(tables, keys), report)
    people.unpersist()
    publish(spark, version)
    return spark.read.schema(REPORT_SCHEMA).parquet(report)
