"""Tables the jobs write: orphan-free fact tables, the quarantine, rejects
and the per-file analysis records."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wellspring.operators.moods import at_risk_employees
from wellspring.plans import files, moods, roster
from wellspring.sources.tables import MOOD_TABLE_SCHEMA, SCHEMAS, read_table


def test_fact_tables_written_without_orphans(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="links-")
    report = {(r["table_name"], r["user_id"]): r["n_rows"]
              for r in roster.enforce_user_links(spark, odd_dir, out).collect()}
    ids = {r["id"] for r in read_table(spark, odd_dir, "staff").collect()}
    for name in ("mood_entries", "journal_posts", "checkin_answers", "chat_messages"):
        raw = read_table(spark, odd_dir, name)
        kept = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(out, name))
        orphans = sum(n for (t, _), n in report.items() if t == name)
        assert kept.count() == raw.count() - orphans
        assert kept.where(~F.col("user_id").isin(*ids)).count() == 0


def test_quarantine_holds_the_invalid_rows(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="moods-")
    table = moods.load_mood_entries(spark, odd_dir, out)
    invalid = {r["id"] for r in table.where(~F.col("valid")).collect()}
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert invalid and {r["id"] for r in quarantine} == invalid
    assert table.where(F.col("mood").isNull() & F.col("valid")).count() == 0


def test_reports_see_appended_picks(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="moods-")
    moods.load_mood_entries(spark, odd_dir, out)
    staff = read_table(spark, odd_dir, "staff")
    user = staff.where("role = 'employee' AND id <> 7").first()["id"]
    # Made-up picks: three sad days after all loaded entries.
    picks = spark.sql(f"SELECT id AS pick_id, {user}L AS user_id, 'Sad' AS label, 'sad' AS emotion, 0.5D AS confidence, "
                      "timestamp'2026-02-01 10:00:00' + make_dt_interval(int(id)) AS picked_at FROM range(3)")
    table = os.path.join(out, "mood_table")
    moods.append_manual_moods(spark, picks, table)
    stored = spark.read.schema(MOOD_TABLE_SCHEMA).parquet(table)
    added = stored.where("mood_date >= '2026-02-01'").collect()
    assert len({r["id"] for r in added}) == 3 and all(r["valid"] and r["mood"] == "Sad" for r in added)
    assert user in {r["user_id"] for r in at_risk_employees(stored, staff).collect()}


def test_second_export_replaces_the_first(spark, odd_dir):
    base, out = tempfile.mkdtemp(prefix="export-"), tempfile.mkdtemp(prefix="export-")
    # Made-up entries: empty text and no text must stay apart.
    for name, n in (("first", 3), ("second", 2)):
        rows = (read_table(spark, odd_dir, "mood_entries").limit(0).unionByName(
            spark.range(n).selectExpr("id", "5L AS user_id", "if(id = 0, '', NULL) AS journal_text"), allowMissingColumns=True))
        rows.write.parquet(os.path.join(base, name, "mood_entries.parquet"))
        exported = moods.export_mood_history(spark, os.path.join(base, name), out)
        assert sorted(str(r["journal_text"]) for r in exported.collect()) == [""] + ["None"] * (n - 1)
    assert moods.read_mood_history_export(spark, out).count() == 2


def test_user_folders_hold_csv_files_and_nothing_else(spark, odd_dir):
    base, out = tempfile.mkdtemp(prefix="export-"), tempfile.mkdtemp(prefix="export-")
    # Made-up entries with text that CSV must quote; one has no user.
    texts = ['a "b", c', "two\nlines", "", None, " \\N ", "é 😀"]
    rows = spark.createDataFrame([(n, None if n == 5 else n // 2, t) for n, t in enumerate(texts)], "id long, user_id long, journal_text string")
    (read_table(spark, odd_dir, "mood_entries").limit(0).unionByName(rows, allowMissingColumns=True)
     .write.parquet(os.path.join(base, "mood_entries.parquet")))
    exported = moods.export_mood_history(spark, base, out).collect()
    assert sorted((str(r["user_id"]), str(r["journal_text"])) for r in exported) == sorted(
        ("None" if n == 5 else str(n // 2), str(t)) for n, t in enumerate(texts))
    version, = os.listdir(out)
    for user in ("0", "1", "2", "__HIVE_DEFAULT_PARTITION__"):
        names = os.listdir(os.path.join(out, version, f"user_id={user}"))
        assert names and all(name.startswith("part-") and name.endswith(".csv") for name in names)
        for name in names:
            with open(os.path.join(out, version, f"user_id={user}", name), encoding="utf-8") as f:
                assert f.readline().startswith("rn,mood_date,sentiment,")


def test_rejected_files_are_written(spark, small_dir):
    out = tempfile.mkdtemp(prefix="files-")
    v = files.validate_files(spark, small_dir, out)
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == v.where(~F.col("accepted")).count() > 0
