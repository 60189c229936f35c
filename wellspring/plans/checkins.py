"""Runnable check-in jobs over the raw tables in ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import checkins as C
from ..operators import recommendations as A
from ..session import run_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "checkin_answers")


def _staff(spark, base_dir):
    return read_table(spark, base_dir, "staff")


def questionnaire_history(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Every user's newest ``limit`` check-ins, numbered from 1, in local time."""
    return C.questionnaire_history(_responses(spark, base_dir), limit)


def team_questionnaire_feed(spark: SparkSession, base_dir: str,
                            since_local: str = "2025-12-01 12:00:00") -> DataFrame:
    """Employees' check-ins at or after ``since_local``, with names."""
    return C.team_questionnaire_feed(_responses(spark, base_dir), _staff(spark, base_dir), since_local)


def team_answer_counts(spark: SparkSession, base_dir: str,
                       since_local: str = "2025-12-01 12:00:00") -> DataFrame:
    """Anonymous counts, shares and ranks of the team questions' answers since ``since_local``."""
    return C.team_answer_counts(_responses(spark, base_dir), _staff(spark, base_dir), since_local)


def checkin_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local week, employees' check-ins in each wellness category, with shares."""
    return C.checkin_category_mix(_responses(spark, base_dir), _staff(spark, base_dir))


def weekly_checkin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local week: check-ins, wishes to talk and the mean overall-mood rating."""
    return C.weekly_checkin_trend(_responses(spark, base_dir))


def checkin_answer_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per answer key: check-ins holding it, blank ones and those lacking it."""
    return C.checkin_answer_coverage(_responses(spark, base_dir))


QUESTIONNAIRE_SCHEMA = (
    "response_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP_NTZ, "
    "answers MAP<STRING, STRING>, total_score INT, max_score INT, category STRING, "
    "wants_to_talk STRING, error STRING")


def score_and_store_checkins(spark: SparkSession, base_dir: str,
                             table: str | None = None) -> DataFrame:
    """Score the check-ins and append them (unscorable ones with their error)
    to the questionnaire table."""
    table = table or os.path.join(run_dir(spark, "score_and_store_checkins"), "questionnaire")
    scored = C.score_checkins(_responses(spark, base_dir))
    write_table(scored, table)
    return (spark.read.schema(QUESTIONNAIRE_SCHEMA).parquet(table)
            .select("response_id", "user_id", "submitted_at", "answers", "total_score",
                    "max_score", "category", "wants_to_talk", "error"))


def scored_checkin_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and store the check-ins, then report every user's scored history."""
    return C.scored_checkin_history(score_and_store_checkins(spark, base_dir))


def scored_team_checkin_feed(spark: SparkSession, base_dir: str,
                             since_local: str = "2025-12-01 12:00:00") -> DataFrame:
    """Score and store the check-ins, then report employees' scored ones since ``since_local``."""
    return C.scored_team_checkin_feed(score_and_store_checkins(spark, base_dir), _staff(spark, base_dir), since_local)


def recommend_support(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write how much each support helped with each main factor, and recommend
    the best one to every user who wants personal advice."""
    table = os.path.join(out_dir or run_dir(spark, "recommend_support"), "support_outcomes")
    outcomes = A.support_outcomes(C.score_checkins(_responses(spark, base_dir)))
    write_table(outcomes.coalesce(1), table)  # at most one row per factor and support
    return A.recommend_support(_responses(spark, base_dir), spark.read.schema(outcomes.schema).parquet(table))
