"""Streaming monitors: per-day mood counts, the employee risk flag and
crisis alerts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import text as T
from ..functions.moods import NEGATIVE_MOODS, canonical_mood, employees
from ..functions.timefn import wall_micros
from .common import (DEFAULT_DEDUP_DELAY, checkpoint, read_batches, read_stream, remembered, run_to_end,
                     write_batch_once)

# --------------------------------------------------------------------------
# Per-day mood counts
# --------------------------------------------------------------------------

COUNTS_SCHEMA = "mood_date DATE, mood STRING, n BIGINT"


def stream_daily_mood_counts(spark: SparkSession, source_dir: str, out_dir: str,
                             file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                             dedup_delay: str | None = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """Keep (mood_date, mood) -> distinct entries current.

    The count state is keyed by stored day, so a late entry, however late,
    updates its own day; nothing is dropped for lateness.  Each micro-batch
    writes the updated days to its own folder; the current counts are the
    newest row of each (day, mood)."""
    raw = read_stream(spark, source_dir, "mood_entries", file_glob, max_files_per_trigger)
    dedup = remembered(raw, "received_at", dedup_delay).dropDuplicates(["id", "received_at"])
    counts = (dedup.select("mood_date", F.coalesce(canonical_mood("sentiment"), F.lit("unknown")).alias("mood"))
              .groupBy("mood_date", "mood").agg(F.count(F.lit(1)).alias("n")))
    changes = os.path.join(out_dir, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, changes, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint(out_dir)))
    return read_daily_counts(spark, out_dir)


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-day mood counts: the newest row of each (day, mood)."""
    c = read_batches(spark, os.path.join(out_dir, "changes"), COUNTS_SCHEMA)
    latest = c.groupBy("mood_date", "mood").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("mood_date", "mood", "n")


# --------------------------------------------------------------------------
# Risk monitor
# --------------------------------------------------------------------------

RISK_STATE_SCHEMA = ("ts ARRAY<BIGINT>, ids ARRAY<BIGINT>, moods ARRAY<STRING>, "
                     "at_risk BOOLEAN, emitted BOOLEAN")
RISK_OUT_SCHEMA = ("user_id BIGINT, at_risk BOOLEAN, last_micros BIGINT, last_sentiment STRING, "
                   "flag_changed BOOLEAN")


def newest_entries(current: list[tuple[int, int, str | None]], batch: pd.DataFrame,
                   k: int) -> list[tuple[int, int, str | None]]:
    """Merge a batch into a user's newest ``k`` entries, newest first; an
    entry already held (a copy) is not added twice."""
    if len(batch):
        top = (batch.drop_duplicates(["id"]).sort_values(["ts", "id"], ascending=False).head(k))
        merged = {(t, i): m for t, i, m in current}
        for t, i, m in zip(top["ts"], top["id"], top["mood"]):
            merged.setdefault((int(t), int(i)), None if pd.isna(m) else m)
        current = [(t, i, m) for (t, i), m in merged.items()]
    return sorted(current, key=lambda e: (e[0], e[1]), reverse=True)[:k]


def keep_newest(k: int):
    """A task that leaves each user's newest ``k`` entries of every batch of rows.

    No others can matter, so a user with a large share of all entries sends
    few of them to the task that holds their state."""
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield (rows.drop_duplicates(["user_id", "id"]).sort_values(["ts", "id"], ascending=False)
                   .groupby("user_id").head(k))
    return task


def _risk_update(streak: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            ts, ids, moods, flag, emitted = state.get
            current = list(zip(ts, ids, moods))
            previous = (flag, current[0] if current else None)
        else:
            current, flag, previous = [], False, None
        for pdf in batches:
            current = newest_entries(current, pdf, streak)
        flag = len(current) >= streak and all(m in NEGATIVE_MOODS for _, _, m in current)
        now = (flag, current[0] if current else None)
        state.update(([t for t, _, _ in current], [i for _, i, _ in current],
                      [m for _, _, m in current], flag, True))
        if now != previous:
            changed = previous is None and flag or previous is not None and previous[0] != flag
            yield pd.DataFrame({"user_id": [key[0]], "at_risk": [flag],
                                "last_micros": [current[0][0]], "last_sentiment": [current[0][2]],
                                "flag_changed": [bool(changed)]})
    return update


RISK_CHANGES_SCHEMA = ("user_id BIGINT, at_risk BOOLEAN, last_micros BIGINT, "
                       "last_sentiment STRING, flag_changed BOOLEAN")


def stream_risk_monitor(spark: SparkSession, source_dir: str, staff: DataFrame, out_dir: str,
                        streak: int = 3, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each employee's risk flag (newest ``streak`` entries all Sad or
    Angry) current as entries stream in.

    The state of a user is only their newest ``streak`` entries, so it stays
    small however long the history; a late entry re-sorts into place and can
    set or clear the flag.  Every change of a user's summary is written to
    ``out_dir``/changes with ``flag_changed`` marking flips of the flag.
    Returns the current state, one row per employee with entries."""
    raw = read_stream(spark, source_dir, "mood_entries", file_glob, max_files_per_trigger)
    emp = employees(staff).select(F.col("id").alias("user_id"))
    entries = (raw.join(emp, "user_id")
               .select("user_id", wall_micros("created_at").alias("ts"), "id",
                       canonical_mood("sentiment").alias("mood")))
    entries = entries.mapInPandas(keep_newest(streak), entries.schema)
    changes = os.path.join(out_dir, "changes")
    flagged = entries.groupBy("user_id").applyInPandasWithState(
        _risk_update(streak), RISK_OUT_SCHEMA, RISK_STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, changes, batch_id)

    run_to_end(flagged.writeStream.outputMode("update").foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint(out_dir)))
    return read_risk_state(spark, out_dir)


def read_risk_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every change the risk monitor has written, with its micro-batch id."""
    return read_batches(spark, os.path.join(out_dir, "changes"), RISK_CHANGES_SCHEMA)


def read_risk_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each employee's current risk state: the newest change of each user."""
    c = read_risk_changes(spark, out_dir)
    latest = c.groupBy("user_id").agg(
        F.max_by(F.struct("at_risk", "last_micros", "last_sentiment"), "batch_id").alias("s"))
    last_entry = F.timestamp_add("MICROSECOND", F.col("s.last_micros"),
                                 F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    return latest.select("user_id", F.col("s.at_risk").alias("at_risk"),
                         last_entry.alias("last_entry"),
                         F.col("s.last_sentiment").alias("last_sentiment"))


# --------------------------------------------------------------------------
# Crisis alerts
# --------------------------------------------------------------------------

ALERT_SCHEMA = "item_id STRING, user_id BIGINT, at TIMESTAMP, first_phrase STRING"


def stream_crisis_alerts(spark: SparkSession, posts_dir: str, chats_dir: str, out_dir: str,
                         posts_glob: str = "*.parquet", chats_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None,
                         dedup_delay: str | None = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """One alert per journal post or user chat turn containing a crisis
    phrase, written exactly once to ``out_dir``/alerts.  Only flagged items
    enter the de-duplication state."""
    posts = (read_stream(spark, posts_dir, "journal_posts", posts_glob, max_files_per_trigger)
             .select(F.concat(F.lit("post:"), F.col("post_id").cast("string")).alias("item_id"),
                     "user_id", F.col("posted_at").alias("at"), "text",
                     F.col("received_at").alias("arrived")))
    chats = (read_stream(spark, chats_dir, "chat_messages", chats_glob, max_files_per_trigger)
             .where(F.col("role") == "user")
             .select(F.concat(F.lit("chat:"), F.col("conv_id").cast("string"), F.lit(":"),
                              F.col("turn").cast("string")).alias("item_id"),
                     "user_id", F.col("sent_at").alias("at"), "text",
                     F.col("sent_at").alias("arrived")))
    items = (remembered(posts, "arrived", dedup_delay)
             .unionByName(remembered(chats, "arrived", dedup_delay)))
    alerts = (items.withColumn("first_phrase", T.crisis_first_phrase("text"))
              .where(F.col("first_phrase").isNotNull())
              .dropDuplicates(["item_id", "arrived"])
              .select("item_id", "user_id", "at", "first_phrase"))
    path = os.path.join(out_dir, "alerts")
    run_to_end(alerts.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint(out_dir)), path)
    return spark.read.schema(ALERT_SCHEMA).parquet(path)
