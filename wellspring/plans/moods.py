"""Runnable mood jobs over the raw tables in ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import load_lexicon
from ..operators import forecast as FC
from ..operators import moods as M
from ..operators import overview as O
from ..session import run_dir, shared_dir
from ..sources.files import exists, latest_version, new_version
from ..sources.sinks import write_csv_folders, write_table
from ..sources.tables import MERGED_MOODS_SCHEMA, MOOD_TABLE_SCHEMA, read_table

def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mood_entries")


def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff")


def load_mood_entries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the raw entries, write the mood table partitioned by mood_date and
    the invalid rows to a quarantine table; return the mood table."""
    out = out_dir or run_dir(spark, "load_mood_entries")
    typed = M.load_mood_entries(_entries(spark, base_dir))
    table = os.path.join(out, "mood_table")
    write_table(typed, table, partition_by="mood_date", cluster_by=["user_id", "id"])
    stored = spark.read.schema(MOOD_TABLE_SCHEMA).parquet(table)
    write_table(stored.where(~F.col("valid")), os.path.join(out, "quarantine"))
    return stored.select(*M.MOOD_TABLE_COLUMNS)


def at_risk_employees(spark: SparkSession, base_dir: str, streak: int = 3) -> DataFrame:
    """Employees whose newest ``streak`` mood entries are all Sad or Angry, with their last entry."""
    return M.at_risk_employees(_entries(spark, base_dir), _staff(spark, base_dir), streak)


def recent_employee_moods(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each employee's newest ``k`` mood entries, numbered, with name and email."""
    return M.recent_employee_moods(_entries(spark, base_dir), _staff(spark, base_dir), k)


def latest_employee_mood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's newest mood entry with name and email, for the manager overview."""
    return M.latest_employee_mood(_entries(spark, base_dir), _staff(spark, base_dir))


def mood_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest entry of every (user, day) with entries, for month calendars."""
    return M.mood_calendar(_entries(spark, base_dir))


def mood_history(spark: SparkSession, base_dir: str, limit: int = 200) -> DataFrame:
    """Every user's newest ``limit`` mood entries, numbered from 1, with all stored fields."""
    return M.mood_history(_entries(spark, base_dir), limit)


def team_mood_feed(spark: SparkSession, base_dir: str, as_of: str = "2025-12-31",
                   limit_days: int = 30) -> DataFrame:
    """Employees' entries on or after ``as_of`` minus ``limit_days`` (local days), with names."""
    return M.team_mood_feed(_entries(spark, base_dir), _staff(spark, base_dir), as_of, limit_days)


def user_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staff row: current mood, entry count and the dashboard's wellness streak figure."""
    return M.user_dashboard(_entries(spark, base_dir), _staff(spark, base_dir))


def mood_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and day: counts of each mood and the mean sentiment score."""
    return M.mood_progress(_entries(spark, base_dir))


def emotion_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the mean share of each emotion over entries that carry a score map."""
    return M.emotion_distribution(_entries(spark, base_dir))


def emotion_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and ISO week, the mean share of each emotion over entries with a score map."""
    return M.emotion_trend(_entries(spark, base_dir))


def mood_day_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: active days and the longest and current runs of consecutive active days."""
    return M.mood_day_streaks(_entries(spark, base_dir))


def negative_run_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: the longest and the current run of consecutive Sad or Angry entries."""
    return M.negative_run_lengths(_entries(spark, base_dir))


def risk_transitions(spark: SparkSession, base_dir: str, streak: int = 3) -> DataFrame:
    """Every entry after which an employee's risk flag turns on or off."""
    return M.risk_transitions(_entries(spark, base_dir), _staff(spark, base_dir), streak)


def weekly_risk_share(spark: SparkSession, base_dir: str, streak: int = 3) -> DataFrame:
    """Per week: employees with entries so far, how many are flagged at risk at the week's end, and the share."""
    return M.weekly_risk_share(_entries(spark, base_dir), _staff(spark, base_dir), streak)


def risk_episodes(spark: SparkSession, base_dir: str, streak: int = 3) -> DataFrame:
    """Every period an employee spent flagged at risk, with start, end and length in days."""
    return M.risk_episodes(_entries(spark, base_dir), _staff(spark, base_dir), streak)


def team_weekly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anonymous weekly figures over employees' entries."""
    return M.team_weekly_summary(_entries(spark, base_dir), _staff(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored day: entries, late entries and the largest delay in seconds."""
    return M.late_arrival_report(_entries(spark, base_dir))


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users with an entry, per stored day."""
    return M.approx_daily_active_users(_entries(spark, base_dir))


def approx_compound_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: exact score count and approximate 10th, 50th and 90th percentiles."""
    return M.approx_compound_quantiles(_entries(spark, base_dir))


def reconcile_emotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed entries with the Neutral-to-Sad override and the display label."""
    return M.reconcile_emotion(_entries(spark, base_dir))


def append_manual_moods(spark: SparkSession, picks: DataFrame, mood_table: str) -> DataFrame:
    """Append manual picks to the mood table at ``mood_table``; return the
    appended rows."""
    rows = M.manual_mood_rows(picks)
    write_table(rows, mood_table, partition_by="mood_date", cluster_by=["user_id", "pick_id"])
    return rows


EXPORT_COLUMNS = ["user_id", "rn", "mood_date", "sentiment", "emotion", "compound_score",
                  "confidence", "journal_text", "source", "created_at", "emotion_scores"]
EXPORT_SCHEMA = (
    "rn INT, mood_date DATE, sentiment STRING, emotion STRING, compound_score DOUBLE, "
    "confidence DOUBLE, journal_text STRING, source STRING, created_at TIMESTAMP_NTZ, "
    "emotion_scores STRING, user_id BIGINT")
# RFC 4180 quoting (doubled quotes), text with line breaks, microsecond times;
# \N stands for NULL, so that empty text stays empty text.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_mood_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        limit: int = 200) -> DataFrame:
    """Write every user's newest ``limit`` entries as CSV with a header row,
    one folder per user (user_id=<id>), and return the exported rows.

    Each run writes a new version folder under ``out_dir``, by default one
    fixed folder on the session's shared storage; a rerun replaces
    the earlier output for readers, who take the newest complete version
    (``read_mood_history_export``).  Nothing is deleted, so a failed rerun
    never destroys the previous export."""
    root = out_dir or os.path.join(shared_dir(spark), "mood_history_export")
    target = new_version(root)
    rows = M.export_rows(_entries(spark, base_dir), limit)
    write_csv_folders(rows, target, "user_id", "rn", CSV_OPTIONS)
    return read_mood_history_export(spark, root)


def read_mood_history_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete export under ``out_dir``."""
    latest = latest_version(spark, out_dir)
    if latest is None:
        raise FileNotFoundError(f"no complete export under {out_dir}")
    return (spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS).csv(latest)
            .select(*EXPORT_COLUMNS))


def mood_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moods read from texts against those picked on the same day."""
    return M.mood_label_agreement(_entries(spark, base_dir))


def merge_moods(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Append the mood entries and usable journal posts that the mood table at
    ``table`` lacks, and return the whole table.

    The table is partitioned by mood_date.  A run that broke off is completed
    by the next, which appends only what is missing."""
    rows = spark.createDataFrame([], MERGED_MOODS_SCHEMA)
    stored = spark.read.schema(MERGED_MOODS_SCHEMA).parquet(table) if exists(spark, table) else rows
    new = O.unmerged(_entries(spark, base_dir), read_table(spark, base_dir, "journal_posts"), stored,
                     load_lexicon(read_table(spark, base_dir, "lexicon")))
    write_table(new, table, partition_by="mood_date", balance="rebalance")
    return spark.read.schema(MERGED_MOODS_SCHEMA).parquet(table)


def refresh_mood_overview(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Bring entries and posts into one mood table, by default a new one, and
    report every employee's current state from it."""
    table = table or os.path.join(run_dir(spark, "refresh_mood_overview"), "mood_table")
    return O.mood_overview(merge_moods(spark, base_dir, table), _staff(spark, base_dir))


def forecast_risk(spark: SparkSession, base_dir: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """How likely each employee is to become at risk within 30 days of ``as_of`` (local time)."""
    return FC.forecast_risk(_entries(spark, base_dir), _staff(spark, base_dir), as_of)
