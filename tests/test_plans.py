"""Physical plans: filters reach the scan, scans read only needed columns,
per-user limits run before the shuffle, and Python runs only where needed."""

from __future__ import annotations

import pytest
from wellspring.plans import checkins, moods, roster, text

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_date_filter_reaches_the_scan(spark, small_dir):
    p = plan(moods.team_mood_feed(spark, small_dir))
    assert "PushedFilters: [IsNotNull(mood_date), GreaterThanOrEqual(mood_date,2025-12-01)]" in p


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(moods.at_risk_employees(spark, small_dir))
    assert "journal_text" not in p and "emotion_scores" not in p


@pytest.mark.parametrize("job", [moods.mood_history, moods.recent_employee_moods, checkins.questionnaire_history])
def test_group_limit_before_shuffle(spark, small_dir, job):
    assert "WindowGroupLimit" in plan(job(spark, small_dir))


@pytest.mark.parametrize("job", [
    moods.at_risk_employees, moods.negative_run_lengths, moods.risk_transitions, moods.mood_calendar,
    checkins.team_answer_counts, roster.lookup_users, text.scrub_corpus, text.tokenize_corpus,
    text.split_sentences, text.score_sentiment, text.score_emotions, text.roll_up_emotions,
    text.repair_corpus, text.identify_languages, text.build_chat_context, text.triage_chats,
])
def test_no_python_in_jvm_jobs(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert not any(node in p for node in PYTHON_NODES)
