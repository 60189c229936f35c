"""The merged mood table and the overview read from it, against a replay in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from wellspring.plans import moods, text
from wellspring.sources.tables import MERGED_MOODS_SCHEMA, read_table

MOODS = {m.lower(): m for m in ("Amazing", "Happy", "Normal", "Sad", "Angry")}
READ = {"Positive": "Happy", "Neutral": "Normal", "Negative": "Sad"}


def replay(spark, base):
    """Overview rows from all entries and posts, newest first per user."""
    polarity = {r["post_id"]: r["polarity"] for r in text.score_sentiment(spark, base).collect()}
    usable = {r["post_id"] for r in text.reject_blank_text(spark, base).where("NOT rejected").collect()}
    entries = {("entry", r["id"]): (r["created_at"], 0, r["id"], MOODS.get((r["sentiment"] or "").strip().lower()), r["user_id"])
               for r in read_table(spark, base, "mood_entries").collect()}
    posts = {("post", r["post_id"]): (r["posted_at"].replace(tzinfo=None) + dt.timedelta(hours=5, minutes=30), 1, r["post_id"],
                                      READ[polarity[r["post_id"]]], r["user_id"])
             for r in read_table(spark, base, "journal_posts").collect() if r["post_id"] in usable}
    by_user = defaultdict(list)
    for row in (entries | posts).values():
        by_user[row[4]].append(row)
    out = []
    for s in read_table(spark, base, "staff").where("role IS NULL OR role = 'employee'").collect():
        rows = sorted(by_user[s["id"]], key=lambda r: r[:3], reverse=True)
        if rows:
            out.append((s["id"], s["username"], s["email"], len(rows), sum(r[1] for r in rows), rows[0][0], rows[0][3],
                        len(rows) >= 3 and all(r[3] in ("Sad", "Angry") for r in rows[:3])))
    return sorted(out), len(entries), len(posts)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_overview_and_rerun(spark, small_dir, odd_dir, which, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    base = small_dir if which == "small" else odd_dir
    table = os.path.join(tempfile.mkdtemp(prefix="overview-"), "mood_table")
    want, n_entries, n_posts = replay(spark, base)
    assert sorted(map(tuple, moods.refresh_mood_overview(spark, base, table).collect())) == want
    for _ in range(2):
        stored = spark.read.schema(MERGED_MOODS_SCHEMA).parquet(table)
        assert (stored.count(), stored.select("id").distinct().count(), stored.where("post_id IS NOT NULL").count()) == (
            n_entries + n_posts, n_entries + n_posts, n_posts)
        assert sorted(map(tuple, moods.refresh_mood_overview(spark, base, table).collect())) == want


def test_late_posts_join_the_table(spark, odd_dir):
    """The second run finds more posts, among them one with a smaller id than all before."""
    base = tempfile.mkdtemp(prefix="overview-")
    table = os.path.join(base, "mood_table")
    for part, ids in (("first", "post_id IN (10, 11)"), ("second", "post_id IN (3, 10, 11, 12)")):
        for name in ("mood_entries", "staff", "lexicon"):
            read_table(spark, odd_dir, name).write.parquet(os.path.join(base, part, f"{name}.parquet"))
        # Made-up posts.
        spark.sql("SELECT id AS post_id, 1L AS user_id, timestamp'2025-05-01 20:00:00' AS posted_at, 'a good day' AS text, "
                  "timestamp'2025-05-01 20:00:00' AS received_at FROM range(20)").where(ids).write.parquet(
                      os.path.join(base, part, "journal_posts.parquet"))
        moods.merge_moods(spark, os.path.join(base, part), table)
    posts = spark.read.schema(MERGED_MOODS_SCHEMA).parquet(table).where("post_id IS NOT NULL").collect()
    assert sorted(r["post_id"] for r in posts) == [3, 10, 11, 12] and len({r["id"] for r in posts}) == 4
    assert {r["mood_date"] for r in posts} == {dt.date(2025, 5, 2)}
