"""Writers of derived tables.

Partitioned writes either range-partition on the partition column plus
tie-break columns (every writer task covers a contiguous run of partition
values, so few files per value, and a hot value is still split because the
tie-break columns divide it), or, when the rows come out of expensive work
that a range sampling pass would run twice, use adaptive rebalancing, which
splits a hot value and merges small ones from the shuffle statistics.
"""

from __future__ import annotations

import os
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .files import disk_path, publish


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                mode: str = "append", fmt: str = "parquet",
                cluster_by: list[str] | None = None, balance: str = "range",
                **options) -> None:
    """Append (by default) ``df`` to a table folder, optionally partitioned
    by ``partition_by`` and clustered inside partitions by ``cluster_by``.
    ``balance`` is 'range' or 'rebalance' (see the module notes)."""
    out = df
    if partition_by and balance == "rebalance":
        out = df.hint("rebalance", partition_by)
    elif partition_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, partition_by, *(cluster_by or []))
    writer = out.write.mode(mode).format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def write_csv_folders(df: DataFrame, path: str, folder_by: str, order_by: str, options: dict[str, str]) -> None:
    """Write ``df`` as CSV with a header row into the new folder ``path``, with
    one folder inside per value of ``folder_by``.

    On a disk the tasks write the files themselves: for each file that goes
    through Hadoop, it starts processes to set permissions, which with many
    small folders takes far longer than the writing."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(n, folder_by, order_by)
    disk = disk_path(df.sparkSession, path)
    if disk is None:
        rows.write.mode("errorifexists").options(**options).partitionBy(folder_by).csv(path)
        return
    columns = [c for c in df.columns if c != folder_by]
    header = ",".join(columns)

    def write(batches):
        task = TaskContext.get()
        lines = (row for b in batches for row in zip(b.column("folder").to_pylist(), b.column("line").to_pylist()))
        for value, group in groupby(lines, itemgetter(0)):
            folder = os.path.join(disk, f"{folder_by}={value}")
            os.makedirs(folder, exist_ok=True)
            # Readers skip names with a leading dot; a repeated task replaces its file.
            started = os.path.join(folder, f".part-{task.partitionId():05d}-{task.taskAttemptId()}")
            with open(started, "w", encoding="utf-8", newline="") as f:
                f.write(header + "\n")
                f.writelines(line + "\n" for _, line in group)
            os.replace(started, os.path.join(folder, f"part-{task.partitionId():05d}.csv"))
        yield from ()

    (rows.sortWithinPartitions(folder_by, order_by)
     .select(F.coalesce(F.col(folder_by).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("folder"),
             F.to_csv(F.struct(*columns), options).alias("line"))
     .mapInArrow(write, "folder string").write.format("noop").mode("overwrite").save())
    publish(df.sparkSession, path)
