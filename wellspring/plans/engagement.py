"""Runnable engagement jobs over the raw tables in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import engagement as G
from ..sources.tables import read_table


def followup_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flagged crisis item, the time until the user's next mood entry or check-in."""
    tables = ("journal_posts", "chat_messages", "mood_entries", "checkin_answers")
    return G.followup_response_times(*(read_table(spark, base_dir, t) for t in tables))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first activity and later month, the users still active."""
    tables = ("mood_entries", "journal_posts", "checkin_answers", "chat_messages")
    return G.retention_cohorts(*(read_table(spark, base_dir, t) for t in tables))
