"""Streams equal their batch counterparts, across several files, copies in
different files and a restart from the checkpoint."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pandas as pd
import pytest

from pyspark.sql import functions as F

from wellspring.functions.text import crisis_first_phrase
from wellspring.operators import moods as M
from wellspring.sources.tables import read_table
from wellspring.streaming import monitors


def stage(spark, base_dir, table, order_col, parts=4):
    """Split a table into ``parts`` files in arrival order, then add a last
    file re-delivering a few rows of the first file; returns the file paths
    in landing order."""
    df = read_table(spark, base_dir, table)
    staged = tempfile.mkdtemp(prefix="stage-")
    df.repartitionByRange(parts, order_col).write.parquet(os.path.join(staged, "all"))
    paths = sorted(glob.glob(os.path.join(staged, "all", "part-*.parquet")))
    first = spark.read.parquet(paths[0])
    first.orderBy(order_col).limit(5).coalesce(1).write.parquet(os.path.join(staged, "again"))
    again = glob.glob(os.path.join(staged, "again", "part-*.parquet"))
    return paths + again


def comparable(df):
    """Maps cannot take part in set operations; compare their sorted entries."""
    return df.withColumn("emotion_scores", F.array_sort(F.map_entries("emotion_scores")))


_CLOCK = [1_700_000_000]


def land(files, landing):
    """Copy files into a landing folder the way they arrive: one after the
    other, each with a later modification time (the order a file source
    reads them in)."""
    os.makedirs(landing, exist_ok=True)
    for k, f in enumerate(files):
        target = os.path.join(landing, f"{len(os.listdir(landing)):04d}-{k}-" + os.path.basename(f))
        shutil.copy(f, target)
        _CLOCK[0] += 10
        os.utime(target, (_CLOCK[0], _CLOCK[0]))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_risk_monitor_equals_batch(spark, small_dir, odd_dir, which):
    small_dir = small_dir if which == "small" else odd_dir
    files = stage(spark, small_dir, "mood_entries", "received_at")
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    staff = read_table(spark, small_dir, "staff")
    land(files[:1], landing)
    monitors.stream_risk_monitor(spark, landing, staff, os.path.join(root, "risk"), max_files_per_trigger=1)
    land(files[1:], landing)
    state = monitors.stream_risk_monitor(spark, landing, staff, os.path.join(root, "risk"),
                                         max_files_per_trigger=1)
    entries = read_table(spark, small_dir, "mood_entries")
    flagged = {r["user_id"] for r in M.at_risk_employees(entries, staff).collect()}
    assert {r["user_id"] for r in state.where("at_risk").collect()} == flagged
    latest = {r["user_id"]: r["created_at"] for r in M.latest_employee_mood(entries, staff).collect()}
    assert {r["user_id"]: r["last_entry"] for r in state.collect()} == latest
    changes = monitors.read_risk_changes(spark, os.path.join(root, "risk"))
    assert changes.where("flag_changed").count() >= len(flagged)


def test_crisis_alerts_once_per_item(spark, small_dir):
    posts = stage(spark, small_dir, "journal_posts", "received_at", 3)
    chats = stage(spark, small_dir, "chat_messages", "sent_at", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    land(posts[:1], os.path.join(root, "posts"))
    land(chats[:1], os.path.join(root, "chats"))
    monitors.stream_crisis_alerts(spark, os.path.join(root, "posts"), os.path.join(root, "chats"),
                                  os.path.join(root, "out"), max_files_per_trigger=1)
    land(posts[1:], os.path.join(root, "posts"))
    land(chats[1:], os.path.join(root, "chats"))
    alerts = monitors.stream_crisis_alerts(spark, os.path.join(root, "posts"), os.path.join(root, "chats"),
                                           os.path.join(root, "out"), max_files_per_trigger=1)
    p = read_table(spark, small_dir, "journal_posts")
    c = read_table(spark, small_dir, "chat_messages").where("role = 'user'")
    want = (p.where(crisis_first_phrase("text").isNotNull()).select("post_id").distinct().count()
            + c.where(crisis_first_phrase("text").isNotNull()).select("conv_id", "turn").distinct().count())
    assert alerts.count() == alerts.select("item_id").distinct().count() == want


def test_only_newest_entries_travel():
    rows = pd.DataFrame({"user_id": [7] * 500 + [8], "ts": [*range(500), 3], "id": [*range(500), 900], "mood": "Sad"})
    kept = pd.concat(monitors.keep_newest(3)(iter([rows, rows[:5]])))
    assert sorted(kept[kept.user_id == 7].ts) == [2, 3, 4, 497, 498, 499] and (kept.user_id == 8).sum() == 1


def test_late_entry_clears_the_flag(spark):
    import datetime as dt
    from wellspring.sources.tables import SCHEMAS
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    t0 = dt.datetime(2025, 5, 1, 9, 0)
    arrive = dt.datetime(2025, 5, 1, 12, 0, tzinfo=dt.timezone.utc)

    def row(i, mood, hours, late=0):
        c = t0 + dt.timedelta(hours=hours)
        return (i, 1, c.date(), mood, None, None, None, None, "manual", c, None,
                arrive + dt.timedelta(hours=hours + late))

    # A made-up employee and mood history for the test.
    staff = spark.createDataFrame([(1, "a", "a@x.org", True, "employee")], SCHEMAS["staff"])
    first = [row(1, "Sad", 1), row(2, "Sad", 2), row(4, "Sad", 4)]
    staged = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame(first, SCHEMAS["mood_entries"]).coalesce(1).write.parquet(os.path.join(staged, "a"))
    land(glob.glob(os.path.join(staged, "a", "part-*.parquet")), landing)
    state = monitors.stream_risk_monitor(spark, landing, staff, os.path.join(root, "risk"))
    assert [tuple(r) for r in state.select("at_risk", "last_sentiment").collect()] == [(True, "Sad")]
    late = [row(3, "Happy", 3, late=30)]
    spark.createDataFrame(late, SCHEMAS["mood_entries"]).coalesce(1).write.parquet(os.path.join(staged, "b"))
    land(glob.glob(os.path.join(staged, "b", "part-*.parquet")), landing)
    state = monitors.stream_risk_monitor(spark, landing, staff, os.path.join(root, "risk"))
    assert [tuple(r) for r in state.select("at_risk", "last_sentiment").collect()] == [(False, "Sad")]
    flips = [r["at_risk"] for r in monitors.read_risk_changes(spark, os.path.join(root, "risk"))
             .where("flag_changed").orderBy("batch_id").collect()]
    assert flips == [True, False]


def test_restart_without_new_files_changes_nothing(spark, small_dir):
    files = stage(spark, small_dir, "journal_posts", "received_at", 2)
    chats = stage(spark, small_dir, "chat_messages", "sent_at", 2)
    root = tempfile.mkdtemp(prefix="stream-")
    land(files, os.path.join(root, "posts"))
    land(chats, os.path.join(root, "chats"))
    moods_files = stage(spark, small_dir, "mood_entries", "received_at", 2)
    land(moods_files, os.path.join(root, "moods"))
    staff = read_table(spark, small_dir, "staff")

    def run():
        a = monitors.stream_crisis_alerts(spark, os.path.join(root, "posts"), os.path.join(root, "chats"),
                                          os.path.join(root, "alerts"))
        c = monitors.stream_daily_mood_counts(spark, os.path.join(root, "moods"), os.path.join(root, "counts"))
        r = monitors.stream_risk_monitor(spark, os.path.join(root, "moods"), staff, os.path.join(root, "risk"))
        return (sorted(map(tuple, a.collect())), sorted(map(tuple, c.collect())),
                sorted(map(tuple, r.collect())))

    first = run()
    assert run() == first
