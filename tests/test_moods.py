"""Mood operators on hand-made histories, and the chunked run logic against
a plain sequential replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from wellspring.operators import moods as M

ENTRY_SCHEMA = ("id bigint, user_id bigint, mood_date date, sentiment string, emotion string, "
                "compound_score double, confidence double, journal_text string, source string, "
                "created_at timestamp_ntz, emotion_scores map<string,double>, received_at timestamp")
STAFF_SCHEMA = "id bigint, username string, email string, is_verified boolean, role string"
T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def entries(spark, rows):
    """rows: (id, user_id, sentiment, created_at)."""
    data = [(i, u, c.date(), s, None, None, None, None, "manual", c, None, c) for i, u, s, c in rows]
    return spark.createDataFrame(data, ENTRY_SCHEMA)


def staff(spark, roles):
    """A made-up roster for the tests."""
    return spark.createDataFrame([(u, f"user{u}", f"u{u}@x.org", True, r) for u, r in roles.items()],
                                 STAFF_SCHEMA)


def seq(user, moods, start_id=1, step=dt.timedelta(hours=5)):
    return [(start_id + k, user, m, T0 + k * step) for k, m in enumerate(moods)]


def test_at_risk_cases(spark):
    rows = (seq(1, ["Happy", "Sad", "Angry", "Sad"], 1)
            + [(20 + k, 2, "Sad", T0 + dt.timedelta(minutes=k)) for k in range(5)]
            + seq(3, ["Sad", "Sad"], 40) + seq(4, ["Sad", None, "Sad"], 50)
            + seq(5, ["Sad", "Sad", "Sad"], 60) + seq(6, [" sad ", "ANGRY", "Sad"], 70)
            + seq(7, ["Sad", "Sad", "Sad"], 80))
    e = entries(spark, rows + rows[:3])  # re-delivered copies count once
    s = staff(spark, {1: "employee", 2: None, 3: "employee", 4: "employee", 5: "manager", 6: "employee"})
    got = {r["user_id"]: (r["streak"], r["last_sentiment"]) for r in M.at_risk_employees(e, s).collect()}
    assert got == {1: (3, "Sad"), 2: (3, "Sad"), 6: (3, "Sad")}


def test_raising_streak_never_adds_users(spark):
    rng = random.Random(3)
    rows = []
    for u in range(1, 30):
        rows += seq(u, [rng.choice(["Sad", "Angry", "Happy", None]) for _ in range(rng.randint(0, 8))], u * 100)
    e = entries(spark, rows)
    s = staff(spark, {u: "employee" for u in range(1, 30)})
    flagged = [{r["user_id"] for r in M.at_risk_employees(e, s, k).collect()} for k in (2, 3, 4, 5)]
    assert all(b <= a for a, b in zip(flagged, flagged[1:]))


def test_ties_break_by_higher_id(spark):
    e = entries(spark, [(1, 1, "Sad", T0), (2, 1, "Happy", T0)])
    assert M.mood_history(e, 200).where("rn = 1").first()["entry_id"] == 2
    assert M.mood_calendar(e).first()["sentiment"] == "Happy"


def test_calendar_latest_of_day(spark):
    e = entries(spark, [(1, 1, "Sad", T0), (2, 1, "Happy", T0 + dt.timedelta(hours=9))])
    rows = M.mood_calendar(e).collect()
    assert [(r["entry_id"], r["sentiment"]) for r in rows] == [(2, "Happy")]


def test_dashboard_without_entries(spark):
    e = entries(spark, seq(1, ["Happy", "Sad"]))
    s = staff(spark, {1: "employee", 2: "admin"})
    got = {r["user_id"]: tuple(r)[1:] for r in M.user_dashboard(e, s).collect()}
    assert got == {1: ("Sad", 2, 2), 2: (None, 0, 1)}


def replay(moods_in_order, streak=3):
    """Sequential reference: (n, longest, current, transitions)."""
    run, longest, flag, changes = 0, 0, False, []
    for k, m in enumerate(moods_in_order):
        neg = m is not None and m.strip().lower() in ("sad", "angry")
        run = run + 1 if neg else 0
        longest = max(longest, run)
        now = run >= streak
        if now != flag:
            changes.append((k, now))
        flag = now
    return len(moods_in_order), longest, run, changes


def test_runs_match_sequential_replay_across_chunks(spark):
    rng = random.Random(11)
    rows, histories, next_id = [], {}, 1
    for u in range(1, 25):
        t = T0
        history = []
        for _ in range(rng.randint(1, 60)):
            # Gaps from seconds to days, so runs cross many hour chunks.
            t = t + dt.timedelta(seconds=rng.choice([0, 30, 600, 3600, 7200, 86400]))
            m = rng.choice(["Sad", "Angry", "Happy", "Normal", None, "sad "])
            rows.append((next_id, u, m, t))
            history.append((t, next_id, m))
            next_id += 1
        histories[u] = history
    e = entries(spark, rows + rows[::7])
    chunk = 600 * 1_000_000  # ten-minute chunks: many runs cross chunk borders
    runs = {r["user_id"]: (r["n_entries"], r["longest_run"], r["current_run"])
            for r in M.negative_run_lengths(e, chunk).collect()}
    assert runs == {r["user_id"]: (r["n_entries"], r["longest_run"], r["current_run"])
                    for r in M.negative_run_lengths(e).collect()}
    s = staff(spark, {u: "employee" for u in histories})
    trans = {}
    for r in M.risk_transitions(e, s, 3, chunk).collect():
        trans.setdefault(r["user_id"], []).append((r["entry_id"], r["at_risk"]))
    for u, history in histories.items():
        ordered = sorted(history, key=lambda x: (x[0], x[1]))
        n, longest, current, changes = replay([m for _, _, m in ordered])
        assert runs[u] == (n, longest, current)
        expected = [(ordered[k][1], v) for k, v in changes]
        assert sorted(trans.get(u, [])) == sorted(expected)


def test_late_arrivals(spark):
    c = dt.datetime(2025, 1, 1, 5, 30)  # local wall time; the instant is 2025-01-01 00:00 UTC
    data = [(1, 1, c.date(), "Sad", None, None, None, None, "manual", c, None,
             dt.datetime(2025, 1, 2, 0, 0, 1, tzinfo=dt.timezone.utc)),
            (2, 1, c.date(), "Sad", None, None, None, None, "manual", c, None,
             dt.datetime(2024, 12, 31, 23, 59, 0, tzinfo=dt.timezone.utc))]
    e = spark.createDataFrame(data, ENTRY_SCHEMA)
    r = M.late_arrival_report(e).first()
    assert (r["entries"], r["late_entries"], r["max_delay_seconds"]) == (2, 1, 86401)


def test_manual_rows_stamp_local_time(spark):
    picks = spark.createDataFrame(
        [(1, 7, "Happy", None, None, dt.datetime(2024, 1, 31, 18, 30, tzinfo=dt.timezone.utc))],
        "pick_id bigint, user_id bigint, label string, emotion string, confidence double, picked_at timestamp")
    r = M.manual_mood_rows(picks).first()
    assert r["mood_date"] == dt.date(2024, 2, 1) and r["created_at"] == dt.datetime(2024, 2, 1, 0, 0)
    assert r["source"] == "manual" and r["compound_score"] is None


def test_emotion_distribution_missing_keys_count_zero(spark):
    data = [(1, 1, T0.date(), "Sad", None, None, None, None, "nlp", T0, {"Sad": 1.0}, T0),
            (2, 1, T0.date(), "Sad", None, None, None, None, "nlp", T0, {"Sad": 0.5, "Happy": 0.5}, T0),
            (3, 1, T0.date(), "Sad", None, None, None, None, "manual", T0, None, T0)]
    e = spark.createDataFrame(data, ENTRY_SCHEMA)
    got = {r["emotion"]: (r["mean_score"], r["n_entries"]) for r in M.emotion_distribution(e).collect()}
    assert got["Sad"] == (0.75, 2) and got["Happy"] == (0.25, 2) and got["Fear"] == (0.0, 2)


def test_plan_limits_before_the_shuffle(spark, small_dir):
    from wellspring.plans import moods as P
    plan = P.at_risk_employees(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_week_start_is_monday(spark):
    from wellspring.functions.timefn import week_start
    df = spark.createDataFrame([(dt.date(2025, 1, d),) for d in range(1, 15)], "d date")
    for r in df.select("d", week_start(F.col("d")).alias("w")).collect():
        assert r["w"].weekday() == 0 and 0 <= (r["d"] - r["w"]).days < 7


def test_day_streaks(spark):
    days = [dt.datetime(2025, 1, d, 9) for d in (1, 2, 3, 5, 6, 9)]
    rows = [(k + 1, 1, "Happy", t) for k, t in enumerate(days)] + [(20, 1, "Sad", days[0])]
    rows += [(30, 2, "Sad", dt.datetime(2025, 2, 1, 9))]
    got = {r["user_id"]: tuple(r)[1:] for r in M.mood_day_streaks(entries(spark, rows + rows[:2])).collect()}
    assert got == {1: (6, 3, 1, dt.date(2025, 1, 9)), 2: (1, 1, 1, dt.date(2025, 2, 1))}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_risk_share_matches_replay(spark, small_dir, odd_dir, which):
    from wellspring.plans import moods as P
    from wellspring.sources.tables import read_table
    small_dir = small_dir if which == "small" else odd_dir
    emp = {r["id"] for r in read_table(spark, small_dir, "staff").collect()
           if r["role"] in (None, "employee")}
    hist = {}
    for r in {r["id"]: r for r in read_table(spark, small_dir, "mood_entries").collect()}.values():
        if r["user_id"] in emp:
            hist.setdefault(r["user_id"], []).append((r["created_at"], r["id"], r["sentiment"]))
    rows = P.weekly_risk_share(spark, small_dir).collect()
    assert rows
    for r in rows:
        end = r["week_start"] + dt.timedelta(days=6)
        seen = flagged = 0
        for h in hist.values():
            upto = sorted(x for x in h if x[0].date() <= end)
            if not upto:
                continue
            seen += 1
            last = [m for _, _, m in upto[-3:]]
            neg = [m is not None and m.strip().lower() in ("sad", "angry") for m in last]
            flagged += len(upto) >= 3 and all(neg)
        assert (r["employees"], r["at_risk"]) == (seen, flagged), r["week_start"]
        assert r["at_risk_share"] == flagged / seen


@pytest.mark.parametrize("which", ["small", "odd"])
def test_risk_episodes_match_replay(spark, small_dir, odd_dir, which):
    from wellspring.plans import moods as P
    from wellspring.sources.tables import read_table
    base = small_dir if which == "small" else odd_dir
    emp = {r["id"] for r in read_table(spark, base, "staff").collect() if r["role"] in (None, "employee")}
    hist = {}
    for r in {r["id"]: r for r in read_table(spark, base, "mood_entries").collect()}.values():
        if r["user_id"] in emp:
            hist.setdefault(r["user_id"], []).append((r["created_at"], r["id"], r["sentiment"]))
    want = set()
    for u, h in hist.items():
        run, start = 0, None
        for t, i, m in sorted(h):
            neg = m is not None and m.strip().lower() in ("sad", "angry")
            run = run + 1 if neg else 0
            if run == 3:
                start = (t, i)
            elif not neg and start is not None:
                want.add((u, start[1], start[0], i, t, (t.date() - start[0].date()).days))
                start = None
        if start is not None:
            want.add((u, start[1], start[0], None, None, None))
    got = {tuple(r) for r in P.risk_episodes(spark, base).collect()}
    assert got == want
