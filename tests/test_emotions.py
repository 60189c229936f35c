"""Emotion roll-up, reconciliation and polarity mapping on hand-made rows."""

from __future__ import annotations

import datetime as dt
from wellspring.operators import checkins as C
from wellspring.operators import moods as M


def test_reconcile_override(spark):
    schema = ("id bigint, user_id bigint, mood_date date, sentiment string, emotion string, "
              "compound_score double, confidence double, journal_text string, source string, "
              "created_at timestamp_ntz, emotion_scores map<string,double>, received_at timestamp")
    t = dt.datetime(2025, 1, 1)
    rows = [(1, 1, t.date(), "Sad", "Neutral", -0.34, 0.9, None, "nlp", t, {"Neutral": 0.9}, t),
            (2, 1, t.date(), "Sad", "Neutral", None, 0.9, None, "nlp", t, None, t),
            (3, 1, t.date(), "Sad", "Neutral", -1.5, 0.9, None, "nlp", t, None, t),
            (4, 1, t.date(), "Sad", "joy", -0.9, 0.2, None, "nlp", t, None, t),
            (5, 1, t.date(), "Sad", "Neutral", -0.9, 0.2, None, "manual", t, None, t)]
    got = {r["id"]: (r["final_emotion_label"], r["emotion_confidence"], r["final_emotion"])
           for r in M.reconcile_emotion(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: ("Sad", 0.34, "Sad 😢"), 2: ("Neutral", 0.9, "Neutral 😐"),
                   3: ("Sad", 1.0, "Sad 😢"), 4: ("joy", 0.2, "joy ")}


def test_feed_cutoffs_date_versus_instant(spark):
    """Mood feeds cut on the stored day (inclusive); check-in feeds on the
    local instant, so an early-morning row on the cutoff day is in the first
    and not the second."""
    # A made-up employee for the test.
    staff = spark.createDataFrame([(1, "a", "a@x.org", True, "employee")],
                                  "id bigint, username string, email string, is_verified boolean, role string")
    local = dt.datetime(2025, 12, 1, 8, 0)
    entries = spark.createDataFrame(
        [(1, 1, local.date(), "Sad", None, None, None, None, "manual", local, None,
          dt.datetime(2025, 12, 1, 2, 30, tzinfo=dt.timezone.utc))],
        "id bigint, user_id bigint, mood_date date, sentiment string, emotion string, "
        "compound_score double, confidence double, journal_text string, source string, "
        "created_at timestamp_ntz, emotion_scores map<string,double>, received_at timestamp")
    assert M.team_mood_feed(entries, staff, "2025-12-31", 30).count() == 1
    responses = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 12, 1, 2, 30, tzinfo=dt.timezone.utc), {"q8_want_to_talk": "Yes"})],
        "response_id bigint, user_id bigint, submitted_at timestamp, answers map<string,string>")
    assert C.team_questionnaire_feed(responses, staff, "2025-12-01 12:00:00").count() == 0
    assert C.team_questionnaire_feed(responses, staff, "2025-12-01 08:00:00").count() == 1
