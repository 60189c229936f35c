"""Explicit schemas of the raw wellbeing tables and their typed scans.

Every scan names its schema, so a file with drifted types fails loudly instead
of silently changing column types, and Parquet column pruning and filter
pushdown apply to every job built on these reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "staff": "id BIGINT, username STRING, email STRING, is_verified BOOLEAN, role STRING",
    "mood_entries": (
        "id BIGINT, user_id BIGINT, mood_date DATE, sentiment STRING, emotion STRING, "
        "compound_score DOUBLE, confidence DOUBLE, journal_text STRING, source STRING, "
        "created_at TIMESTAMP_NTZ, emotion_scores MAP<STRING, DOUBLE>, received_at TIMESTAMP"),
    "journal_posts": (
        "post_id BIGINT, user_id BIGINT, posted_at TIMESTAMP, text STRING, "
        "received_at TIMESTAMP"),
    "checkin_answers": (
        "response_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP, "
        "answers MAP<STRING, STRING>"),
    "chat_messages": (
        "conv_id BIGINT, turn INT, role STRING, text STRING, user_id BIGINT, "
        "sent_at TIMESTAMP"),
    "uploads": (
        "file_id BIGINT, filename STRING, content BINARY, uploaded_by STRING, "
        "uploaded_at TIMESTAMP, column_hint STRING"),
    "fine_emotions": "text_id BIGINT, label STRING, score DOUBLE",
    "emotion_annotations": (
        "text_id BIGINT, annotator_id BIGINT, emotion STRING, annotated_at TIMESTAMP"),
    "account_requests": (
        "request_id BIGINT, kind STRING, user_id BIGINT, username STRING, email STRING, "
        "role STRING, requested_at TIMESTAMP"),
    "lexicon": "kind STRING, lang STRING, term STRING, target STRING, weight DOUBLE",
    "language_samples": "sample_id BIGINT, lang STRING, text STRING",
}


# The typed mood table as stored: partition column last.
MOOD_TABLE_SCHEMA = (
    "id BIGINT, user_id BIGINT, sentiment STRING, mood STRING, emotion STRING, "
    "compound_score DOUBLE, confidence DOUBLE, journal_text STRING, source STRING, "
    "created_at TIMESTAMP_NTZ, emotion_scores MAP<STRING, DOUBLE>, valid BOOLEAN, "
    "mood_date DATE")

# The mood table that journal posts are merged into: their entries name the post.
MERGED_MOODS_SCHEMA = MOOD_TABLE_SCHEMA.replace("mood_date DATE", "post_id BIGINT, mood_date DATE")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
