"""Mood-entry analytics: the typed mood table, calendars, histories, team
feeds, dashboards and negative-streak detection.

Raw mood entries may be re-delivered: rows sharing an ``id`` are exact copies
and count once.  Operators avoid a full de-duplication shuffle where copies
cannot change the answer (latest-entry aggregates) and otherwise de-duplicate
with a partial (map-side) aggregate, so that even one id copied a billion
times is collapsed before the shuffle.

"Newest" always means latest ``created_at``, ties broken by higher ``id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.moods import (EMOTION_EMOJI, EMOTIONS, MOODS, canonical_mood, employees,
                               is_negative)
from ..functions.sqltext import SQL_EMPLOYEES as _EMP
from ..functions.sqltext import SQL_ENTRIES as _E
from ..functions.sqltext import SQL_MOOD as _MOOD
from ..functions.timefn import (instant_micros_from_local, local_wall_time, month_start,
                                wall_micros, week_start)

MOOD_TABLE_COLUMNS = ["id", "user_id", "mood_date", "sentiment", "mood", "emotion",
                      "compound_score", "confidence", "journal_text", "source",
                      "created_at", "emotion_scores", "valid"]


def newest_first() -> list[Column]:
    """Newest first: latest created_at, then higher id."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per entry id (copies are equal rows, so any copy will do)."""
    return entries.dropDuplicates(["id"])


def newest_per_user(entries: DataFrame, k: int, rank_col: str = "rn",
                    user_col: str = "user_id", order: list[Column] | None = None) -> DataFrame:
    """Each user's newest ``k`` distinct entries, numbered from 1.

    ``dense_rank`` gives copies of one entry the same number, so Spark's
    group limit runs map-side before the shuffle and keeps at most ``k``
    ranks per user per partition; copies are dropped afterwards on the
    already user-partitioned rows, without another exchange.
    """
    order = order or newest_first()
    w = Window.partitionBy(user_col).orderBy(*order)
    ranked = entries.withColumn(rank_col, F.dense_rank().over(w))
    return (ranked.where(F.col(rank_col) <= k)
            .dropDuplicates([user_col, rank_col])
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def employee_names(staff: DataFrame) -> DataFrame:
    """(user_id, username, email) of employees."""
    return employees(staff).select(F.col("id").alias("user_id"), "username", "email")


# --------------------------------------------------------------------------
# Typed mood table
# --------------------------------------------------------------------------

def load_mood_entries(raw: DataFrame) -> DataFrame:
    """Raw entries -> the typed mood table: one row per id, legacy source
    defaulted to 'manual', canonical ``mood`` and a ``valid`` flag.  Invalid
    rows are kept and flagged so that they can be quarantined."""
    return type_mood_rows(distinct_entries(raw))


def type_mood_rows(e: DataFrame, *also: str) -> DataFrame:
    """Row-by-row part of the typed load (no de-duplication), shared by all
    jobs that write the mood table.  Columns named in ``also`` are kept."""
    source = F.coalesce(F.col("source"), F.lit("manual"))
    mood = canonical_mood("sentiment")
    score_ok = F.col("compound_score").isNull() | F.col("compound_score").between(-1.0, 1.0)
    conf_ok = F.col("confidence").isNull() | F.col("confidence").between(0.0, 1.0)
    valid = mood.isNotNull() & source.isin("manual", "nlp") & score_ok & conf_ok
    return e.select(
        "id", "user_id", "mood_date", "sentiment", mood.alias("mood"), "emotion",
        "compound_score", "confidence", "journal_text", source.alias("source"),
        "created_at", "emotion_scores", F.coalesce(valid, F.lit(False)).alias("valid"), *also)


def entry_id(origin: str, key: str) -> Column:
    """The mood table's id of an entry that has its own key where it comes from."""
    return F.xxhash64(F.lit(origin), F.col(key)).alias("id")


def manual_mood_rows(picks: DataFrame) -> DataFrame:
    """Manual mood picks -> mood-table rows, with their pick_id.

    ``picks`` has pick_id, user_id, label, emotion, confidence and picked_at
    (a UTC instant).  Labels are stored as given; the entry is stamped with
    local wall time and its local date.  The entry id is derived from the
    pick_id, so a pick that is appended twice still counts once."""
    created = local_wall_time("picked_at")
    return type_mood_rows(picks.select(
        entry_id("manual pick", "pick_id"), "pick_id", "user_id", F.to_date(created).alias("mood_date"),
        F.col("label").alias("sentiment"), F.col("emotion"),
        F.lit(None).cast("double").alias("compound_score"),
        F.col("confidence").cast("double").alias("confidence"),
        F.lit(None).cast("string").alias("journal_text"), F.lit("manual").alias("source"),
        created.alias("created_at"),
        F.lit(None).cast("map<string,double>").alias("emotion_scores")), "pick_id")


# --------------------------------------------------------------------------
# Per-user views
# --------------------------------------------------------------------------

def mood_calendar(entries: DataFrame) -> DataFrame:
    """Latest entry of every (user, stored mood_date) with entries."""
    latest = F.max(F.struct("created_at", "id", "sentiment", "emotion",
                            "compound_score", "confidence")).alias("m")
    return (entries.groupBy("user_id", "mood_date").agg(latest)
            .select("user_id", "mood_date", F.col("m.id").alias("entry_id"),
                    "m.sentiment", "m.emotion", "m.compound_score", "m.confidence",
                    "m.created_at"))


def mood_history(entries: DataFrame, limit: int = 200) -> DataFrame:
    """Every user's newest ``limit`` entries, numbered from 1, all fields."""
    top = newest_per_user(entries, limit)
    return top.select("user_id", "rn", F.col("id").alias("entry_id"), "mood_date",
                      "sentiment", "emotion", "compound_score", "confidence",
                      "emotion_scores", "journal_text", "source", "created_at")


def export_rows(entries: DataFrame, limit: int = 200) -> DataFrame:
    """The rows of a per-user history export; the score map becomes JSON text."""
    top = newest_per_user(entries, limit)
    return top.select("user_id", "rn", "mood_date", "sentiment", "emotion",
                      "compound_score", "confidence", "journal_text", "source",
                      "created_at", F.to_json("emotion_scores").alias("emotion_scores"))


def recent_employee_moods(entries: DataFrame, staff: DataFrame, k: int = 3) -> DataFrame:
    """Each employee's newest ``k`` entries, numbered, with name and email."""
    top = newest_per_user(entries.select("user_id", "id", "sentiment", "created_at"), k)
    return (top.join(employee_names(staff), "user_id")
            .select("user_id", "rn", "username", "email", F.col("id").alias("entry_id"),
                    "sentiment", "created_at"))


def at_risk_employees(entries: DataFrame, staff: DataFrame, streak: int = 3) -> DataFrame:
    """Employees whose newest ``streak`` entries are all Sad or Angry.

    Entries count, not days; fewer than ``streak`` entries is never a risk and
    a NULL or unrecognised mood breaks the streak.  Only the newest ``streak``
    entries per user ever cross the shuffle."""
    top = newest_per_user(entries.select("user_id", "id", "created_at", "sentiment"), streak)
    mood = canonical_mood("sentiment")
    per_user = top.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_negative(mood)).alias("n_negative"),
        F.max(F.struct(F.col("created_at"), F.col("id"), mood.alias("mood"))).alias("last"))
    flagged = per_user.where((F.col("n") == streak) & (F.col("n_negative") == streak))
    return (flagged.join(employee_names(staff), "user_id")
            .select("user_id", "username", "email", F.lit(streak).cast("int").alias("streak"),
                    F.col("last.created_at").alias("last_entry"),
                    F.col("last.mood").alias("last_sentiment")))


def latest_employee_mood(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Each employee's newest entry (every mood), with name and email.

    A max over (created_at, id) is copy-insensitive and combines map-side, so
    a heavy user's rows collapse before the shuffle."""
    latest = F.max(F.struct("created_at", "id", "mood_date", "sentiment", "emotion",
                            "confidence")).alias("m")
    per_user = entries.groupBy("user_id").agg(latest)
    return (per_user.join(employee_names(staff), "user_id")
            .select("user_id", "username", "email", F.col("m.id").alias("entry_id"),
                    "m.mood_date", "m.sentiment", "m.emotion", "m.confidence",
                    "m.created_at"))


def team_mood_feed(entries: DataFrame, staff: DataFrame, as_of: dt.date | str,
                   limit_days: int = 30) -> DataFrame:
    """Employees' entries with stored mood_date on or after as_of - limit_days."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), limit_days)
    recent = distinct_entries(entries.where(F.col("mood_date") >= cutoff))
    return (recent.join(employee_names(staff), "user_id")
            .select(F.col("id").alias("entry_id"), "user_id", "username", "email",
                    "mood_date", "sentiment", "emotion", "compound_score", "confidence",
                    "created_at"))


def user_dashboard(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff row: current mood, entry count and the dashboard's wellness
    streak figure, which is max(entry_count, 1) rather than a run of days."""
    per_user = entries.groupBy("user_id").agg(
        F.count_distinct("id").alias("entry_count"),
        F.max(F.struct("created_at", "id", "sentiment")).alias("m"))
    out = (staff.select(F.col("id").alias("user_id"))
           .join(per_user, "user_id", "left")
           .select("user_id", F.col("m.sentiment").alias("current_mood"),
                   F.coalesce("entry_count", F.lit(0)).cast("bigint").alias("entry_count")))
    return out.withColumn("wellness_streak", F.greatest("entry_count", F.lit(1)).cast("bigint"))


def mood_progress(entries: DataFrame) -> DataFrame:
    """Per user and stored day: entries, count of each mood, mean score."""
    e = distinct_entries(entries).withColumn("mood", canonical_mood("sentiment"))
    counts = [F.count_if(F.col("mood") == m).alias(m.lower()) for m in MOODS]
    return (e.groupBy("user_id", "mood_date")
            .agg(F.count(F.lit(1)).alias("entries"), *counts,
                 F.avg("compound_score").alias("avg_compound")))


def emotion_distribution(entries: DataFrame) -> DataFrame:
    """Per user, the mean share of each emotion over entries with a score map;
    a missing key counts as 0."""
    e = distinct_entries(entries.where(F.col("emotion_scores").isNotNull())
                         .select("id", "user_id", "emotion_scores"))
    means = [F.avg(F.coalesce(F.try_element_at("emotion_scores", F.lit(x)), F.lit(0.0))).alias(x)
             for x in EMOTIONS]
    per_user = e.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_entries"), *means)
    pairs = F.array(*[F.struct(F.lit(x).alias("emotion"), F.col(x).alias("mean_score"))
                      for x in EMOTIONS])
    return (per_user.select("user_id", "n_entries", F.inline(pairs))
            .select("user_id", "emotion", "mean_score", "n_entries"))


# --------------------------------------------------------------------------
# Negative runs, replayed in time order
# --------------------------------------------------------------------------

# Width of the time chunks a user's history is cut into, so that a user with
# a huge history is spread over many tasks instead of one.  Accounts with very
# dense hours can use narrower chunks.
CHUNK_MICROS = 3600 * 1_000_000


def _chunked_runs(entries: DataFrame, chunk_micros: int = CHUNK_MICROS) -> tuple[DataFrame, DataFrame]:
    """Negative-run structure of every user's entries, oldest first.

    Entries are cut into (user, hour) chunks.  Inside a chunk a window finds
    each row's local run; chunk summaries (length, leading and trailing run,
    longest run) are then combined per user in chunk order, which needs only
    one small row per chunk.  Returns (rows, chunks): rows carry ``run`` (the
    run ending at the row, 0 when not negative) and ``prev_run`` (the run
    ending at the previous entry); chunks carry per-chunk figures and
    ``carried_in``/``carried_out``.
    """
    e = (distinct_entries(entries.select("id", "user_id", "created_at", "sentiment"))
         .withColumn("neg", is_negative(canonical_mood("sentiment")))
         .withColumn("chunk", F.floor(wall_micros("created_at") / F.lit(chunk_micros))))
    w = Window.partitionBy("user_id", "chunk").orderBy("created_at", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (e.withColumn("pos", F.row_number().over(w))
            .withColumn("last_break",
                        F.coalesce(F.max(F.when(~F.col("neg"), F.col("pos"))).over(upto), F.lit(0)))
            .withColumn("local_run",
                        F.when(F.col("neg"), F.col("pos") - F.col("last_break")).otherwise(0))
            .withColumn("prev_local", F.lag("local_run").over(w))
            .withColumn("prev_last_break", F.lag("last_break").over(w)))
    chunks = rows.groupBy("user_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("neg") & (F.col("last_break") == 0)).alias("prefix"),
        F.max_by("local_run", "pos").alias("suffix"),
        F.max("local_run").alias("best"))
    all_neg = F.col("prefix") == F.col("n")
    wu = Window.partitionBy("user_id").orderBy("chunk")
    chunks = (chunks
              .withColumn("grp", F.sum(F.when(all_neg, 0).otherwise(1))
                          .over(wu.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("carried_out",
                          F.sum(F.when(all_neg, F.col("n")).otherwise(F.col("suffix")))
                          .over(Window.partitionBy("user_id", "grp").orderBy("chunk")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("carried_in", F.coalesce(F.lag("carried_out").over(wu), F.lit(0))))
    carry = chunks.select("user_id", "chunk", "carried_in")
    rows = rows.join(carry, ["user_id", "chunk"])
    run = F.when(F.col("neg") & (F.col("last_break") == 0),
                 F.col("local_run") + F.col("carried_in")).otherwise(F.col("local_run"))
    prev_run = (F.when(F.col("pos") == 1, F.col("carried_in"))
                .when((F.col("prev_local") > 0) & (F.col("prev_last_break") == 0),
                      F.col("prev_local") + F.col("carried_in"))
                .otherwise(F.col("prev_local")))
    rows = rows.withColumn("run", run).withColumn("prev_run", prev_run)
    return rows, chunks


def negative_run_lengths(entries: DataFrame, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Per user: entries, longest run of consecutive Sad/Angry entries and
    the run ending at the newest entry."""
    _, chunks = _chunked_runs(entries, chunk_micros)
    return chunks.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_entries"),
        F.max(F.greatest("best", F.col("carried_in") + F.col("prefix"))).cast("int").alias("longest_run"),
        F.max_by("carried_out", "chunk").cast("int").alias("current_run"))


def risk_transitions(entries: DataFrame, staff: DataFrame, streak: int = 3,
                     chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Every entry after which an employee's risk flag (newest ``streak``
    entries all negative) turns on or off, replayed oldest first."""
    emp = employees(staff).select(F.col("id").alias("user_id"))
    rows, _ = _chunked_runs(entries.join(emp, "user_id", "left_semi"), chunk_micros)
    turned_on = F.col("neg") & (F.col("run") == streak)
    turned_off = ~F.col("neg") & (F.col("prev_run") >= streak)
    return (rows.where(turned_on | turned_off)
            .select("user_id", F.col("id").alias("entry_id"), "created_at",
                    F.col("neg").alias("at_risk")))


# --------------------------------------------------------------------------
# Team and operations reports
# --------------------------------------------------------------------------

def team_weekly_summary(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Anonymous weekly figures over employees' entries."""
    emp = employees(staff).select(F.col("id").alias("user_id"))
    e = (distinct_entries(entries.select("id", "user_id", "mood_date", "sentiment",
                                         "compound_score"))
         .join(emp, "user_id", "left_semi")
         .withColumn("mood", canonical_mood("sentiment")))
    n_moods = F.count("mood")
    return (e.groupBy(week_start("mood_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("user_id").alias("active_users"),
                 F.when(n_moods > 0, F.count_if(is_negative(F.col("mood"))) / n_moods)
                 .alias("negative_share"),
                 F.avg("compound_score").alias("avg_compound")))


def late_arrival_report(entries: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per stored day: entries, entries that arrived more than
    ``late_after_hours`` after their local stamp, and the largest delay."""
    e = distinct_entries(entries.select("id", "mood_date", "created_at", "received_at"))
    delay = F.unix_micros("received_at") - instant_micros_from_local("created_at")
    e = e.withColumn("delay", delay)
    return (e.groupBy("mood_date")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("delay") > F.lit(late_after_hours * 3600 * 1_000_000)).alias("late_entries"),
                 F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def approx_daily_active_users(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per stored day (HyperLogLog++, mergeable)."""
    return (entries.groupBy("mood_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users")))


def approx_compound_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact count and approximate 10th/50th/90th percentile scores."""
    e = distinct_entries(entries.where(F.col("compound_score").isNotNull())
                         .select("id", "mood_date", "compound_score"))
    q = F.percentile_approx("compound_score", [0.1, 0.5, 0.9], accuracy)
    return (e.groupBy(month_start("mood_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def reconcile_emotion(entries: DataFrame) -> DataFrame:
    """Analysed entries: a Neutral emotion with a clearly negative score
    becomes Sad at confidence min(|score|, 1); add the display label."""
    e = distinct_entries(entries.where(F.col("source") == "nlp"))
    override = (F.col("emotion") == "Neutral") & (F.col("compound_score") <= -0.05)
    label = F.when(override, F.lit("Sad")).otherwise(F.col("emotion"))
    conf = F.when(override, F.least(F.abs("compound_score"), F.lit(1.0))).otherwise(F.col("confidence"))
    emoji = F.create_map(*[F.lit(x) for k, v in EMOTION_EMOJI.items() for x in (k, v)])
    return (e.select("id", label.alias("final_emotion_label"), conf.alias("emotion_confidence"),
                     "emotion_scores")
            .withColumn("final_emotion",
                        F.concat(F.col("final_emotion_label"), F.lit(" "),
                                 F.coalesce(F.try_element_at(emoji, F.col("final_emotion_label")),
                                            F.lit(""))))
            .select("id", "final_emotion_label", "emotion_confidence", "final_emotion",
                    "emotion_scores"))


# --------------------------------------------------------------------------
# Reference statements (DuckDB, over the raw tables) used by the tests
# --------------------------------------------------------------------------

_RANKED = (f"(SELECT *, {_MOOD} AS mood, row_number() OVER (PARTITION BY user_id "
           f"ORDER BY created_at DESC, id DESC) AS rn FROM {_E})")

AT_RISK_EMPLOYEES_SQL = f"""
WITH t AS (
  SELECT user_id, count(*) AS n, count(*) FILTER (WHERE mood IN ('Sad', 'Angry')) AS neg,
         max(created_at) FILTER (WHERE rn = 1) AS last_entry,
         max(mood) FILTER (WHERE rn = 1) AS last_sentiment
  FROM {_RANKED} WHERE rn <= 3 GROUP BY user_id)
SELECT t.user_id, e.username, e.email, CAST(3 AS INTEGER) AS streak, last_entry, last_sentiment
FROM t JOIN {_EMP} e USING (user_id) WHERE n = 3 AND neg = 3
"""

RECENT_EMPLOYEE_MOODS_SQL = f"""
SELECT r.user_id, CAST(rn AS INTEGER) AS rn, e.username, e.email, r.id AS entry_id,
       r.sentiment, r.created_at
FROM {_RANKED} r JOIN {_EMP} e USING (user_id) WHERE rn <= 3
"""

LATEST_EMPLOYEE_MOOD_SQL = f"""
SELECT r.user_id, e.username, e.email, r.id AS entry_id, r.mood_date, r.sentiment, r.emotion,
       r.confidence, r.created_at
FROM {_RANKED} r JOIN {_EMP} e USING (user_id) WHERE rn = 1
"""

MOOD_CALENDAR_SQL = f"""
SELECT user_id, mood_date, id AS entry_id, sentiment, emotion, compound_score, confidence, created_at
FROM {_E} QUALIFY row_number() OVER (PARTITION BY user_id, mood_date
                                     ORDER BY created_at DESC, id DESC) = 1
"""

MOOD_HISTORY_SQL = f"""
SELECT user_id, CAST(rn AS INTEGER) AS rn, id AS entry_id, mood_date, sentiment, emotion,
       compound_score, confidence, emotion_scores, journal_text, source, created_at
FROM {_RANKED} WHERE rn <= 200
"""

TEAM_MOOD_FEED_SQL = f"""
SELECT m.id AS entry_id, m.user_id, e.username, e.email, m.mood_date, m.sentiment, m.emotion,
       m.compound_score, m.confidence, m.created_at
FROM {_E} m JOIN {_EMP} e USING (user_id)
WHERE m.mood_date >= DATE '2025-12-31' - INTERVAL 30 DAY
"""

USER_DASHBOARD_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS entry_count,
                  max(sentiment) FILTER (WHERE rn = 1) AS current_mood
           FROM {_RANKED} GROUP BY user_id)
SELECT s.id AS user_id, u.current_mood, coalesce(u.entry_count, 0) AS entry_count,
       greatest(coalesce(u.entry_count, 0), 1) AS wellness_streak
FROM staff s LEFT JOIN u ON u.user_id = s.id
"""

MOOD_PROGRESS_SQL = f"""
SELECT user_id, mood_date, count(*) AS entries,
       count(*) FILTER (WHERE mood = 'Amazing') AS amazing,
       count(*) FILTER (WHERE mood = 'Happy') AS happy,
       count(*) FILTER (WHERE mood = 'Normal') AS normal,
       count(*) FILTER (WHERE mood = 'Sad') AS sad,
       count(*) FILTER (WHERE mood = 'Angry') AS angry,
       avg(compound_score) AS avg_compound
FROM (SELECT *, {_MOOD} AS mood FROM {_E}) GROUP BY user_id, mood_date
"""

EMOTION_DISTRIBUTION_SQL = f"""
WITH m AS (SELECT * FROM {_E} WHERE emotion_scores IS NOT NULL),
     em AS (SELECT unnest(['Happy', 'Sad', 'Stress', 'Angry', 'Fear', 'Neutral']) AS emotion)
SELECT m.user_id, em.emotion, avg(coalesce(m.emotion_scores[em.emotion], 0)) AS mean_score,
       count(*) AS n_entries
FROM m, em GROUP BY m.user_id, em.emotion
"""

_RUNS = f"""
WITH s AS (SELECT user_id, id, created_at, coalesce({_MOOD} IN ('Sad', 'Angry'), false) AS neg
           FROM {_E}),
     g AS (SELECT *, row_number() OVER w AS pos,
                  sum(CASE WHEN neg THEN 0 ELSE 1 END) OVER w AS breaks
           FROM s WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     r AS (SELECT *, CASE WHEN neg THEN row_number() OVER (PARTITION BY user_id, breaks
                                                           ORDER BY created_at, id) - 1
                                        + CASE WHEN breaks = 0 THEN 1 ELSE 0 END
                          ELSE 0 END AS run
           FROM g)
"""

NEGATIVE_RUN_LENGTHS_SQL = _RUNS + """
SELECT user_id, count(*) AS n_entries, CAST(max(run) AS INTEGER) AS longest_run,
       CAST(arg_max(run, pos) AS INTEGER) AS current_run
FROM r GROUP BY user_id
"""

RISK_TRANSITIONS_SQL = _RUNS.replace(f"FROM {_E})", f"FROM {_E} WHERE user_id IN "
                                     f"(SELECT user_id FROM {_EMP}))", 1) + """
, f AS (SELECT *, run >= 3 AS flag,
               coalesce(lag(run >= 3) OVER (PARTITION BY user_id ORDER BY created_at, id), false) AS prev
        FROM r)
SELECT user_id, id AS entry_id, created_at, flag AS at_risk FROM f WHERE flag <> prev
"""

TEAM_WEEKLY_SUMMARY_SQL = f"""
WITH m AS (SELECT *, {_MOOD} AS mood FROM {_E} WHERE user_id IN (SELECT user_id FROM {_EMP}))
SELECT CAST(date_trunc('week', mood_date) AS DATE) AS week_start, count(*) AS entries,
       count(DISTINCT user_id) AS active_users,
       CASE WHEN count(mood) > 0 THEN count(*) FILTER (WHERE mood IN ('Sad', 'Angry'))
                                      / count(mood) END AS negative_share,
       avg(compound_score) AS avg_compound
FROM m GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT mood_date, epoch_us(received_at) - (epoch_us(created_at) - 19800000000) AS delay
           FROM {_E})
SELECT mood_date, count(*) AS entries, count(*) FILTER (WHERE delay > 86400000000) AS late_entries,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY mood_date
"""

RECONCILE_EMOTION_SQL = f"""
WITH m AS (SELECT *, emotion = 'Neutral' AND compound_score <= -0.05 AS flip
           FROM {_E} WHERE source = 'nlp'),
     l AS (SELECT id, CASE WHEN flip THEN 'Sad' ELSE emotion END AS final_emotion_label,
                  CASE WHEN flip THEN least(abs(compound_score), 1) ELSE confidence END
                      AS emotion_confidence, emotion_scores FROM m)
SELECT id, final_emotion_label, emotion_confidence,
       final_emotion_label || ' ' || coalesce(CASE final_emotion_label WHEN 'Happy' THEN '😊'
           WHEN 'Sad' THEN '😢' WHEN 'Stress' THEN '😫' WHEN 'Angry' THEN '😡'
           WHEN 'Fear' THEN '😨' WHEN 'Neutral' THEN '😐' END, '') AS final_emotion,
       emotion_scores
FROM l
"""

LOAD_MOOD_ENTRIES_SQL = f"""
WITH m AS (SELECT *, {_MOOD} AS mood, coalesce(source, 'manual') AS src FROM {_E})
SELECT id, user_id, mood_date, sentiment, mood, emotion, compound_score, confidence, journal_text,
       src AS source, created_at, emotion_scores,
       coalesce(mood IS NOT NULL AND src IN ('manual', 'nlp')
                AND (compound_score IS NULL OR compound_score BETWEEN -1 AND 1)
                AND (confidence IS NULL OR confidence BETWEEN 0 AND 1), false) AS valid
FROM m
"""


def emotion_trend(entries: DataFrame) -> DataFrame:
    """Per user and ISO week of the stored day: the mean share of each of
    the six emotions over entries that carry a score map (a missing key
    counts as 0), for the chart of a user's emotional mix over time."""
    e = distinct_entries(entries.where(F.col("emotion_scores").isNotNull())
                         .select("id", "user_id", "mood_date", "emotion_scores"))
    means = [F.avg(F.coalesce(F.try_element_at("emotion_scores", F.lit(x)), F.lit(0.0))).alias(x)
             for x in EMOTIONS]
    per_week = (e.groupBy("user_id", week_start("mood_date").alias("week_start"))
                .agg(F.count(F.lit(1)).alias("n_entries"), *means))
    pairs = F.array(*[F.struct(F.lit(x).alias("emotion"), F.col(x).alias("mean_score"))
                      for x in EMOTIONS])
    return (per_week.select("user_id", "week_start", "n_entries", F.inline(pairs))
            .select("user_id", "week_start", "emotion", "mean_score", "n_entries"))

EMOTION_TREND_SQL = f"""
WITH m AS (SELECT * FROM {_E} WHERE emotion_scores IS NOT NULL),
     em AS (SELECT unnest(['Happy', 'Sad', 'Stress', 'Angry', 'Fear', 'Neutral']) AS emotion)
SELECT m.user_id, CAST(date_trunc('week', m.mood_date) AS DATE) AS week_start, em.emotion,
       avg(coalesce(m.emotion_scores[em.emotion], 0)) AS mean_score, count(*) AS n_entries
FROM m, em GROUP BY ALL
"""


def mood_day_streaks(entries: DataFrame) -> DataFrame:
    """Per user: active days (stored days with an entry), the longest run of
    consecutive active days, the run ending at the last active day, and that
    day.  Days are de-duplicated first, so each user's window holds at most
    one row per calendar day however many entries the user has."""
    days = entries.select("user_id", "mood_date").distinct()
    w = Window.partitionBy("user_id").orderBy("mood_date")
    islands = (days.withColumn("island", F.date_sub("mood_date", F.row_number().over(w).cast("int")))
               .groupBy("user_id", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.max("mood_date").alias("last_day")))
    return islands.groupBy("user_id").agg(
        F.sum("length").cast("bigint").alias("active_days"),
        F.max("length").cast("int").alias("longest_streak_days"),
        F.max_by("length", "last_day").cast("int").alias("current_streak_days"),
        F.max("last_day").alias("last_active_day"))


MOOD_DAY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, mood_date FROM mood_entries),
     i AS (SELECT user_id, mood_date,
                  mood_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY mood_date) AS INTEGER)
                      AS island
           FROM d),
     g AS (SELECT user_id, island, count(*) AS length, max(mood_date) AS last_day FROM i GROUP BY ALL)
SELECT user_id, sum(length) AS active_days, CAST(max(length) AS INTEGER) AS longest_streak_days,
       CAST(arg_max(length, last_day) AS INTEGER) AS current_streak_days, max(last_day) AS last_active_day
FROM g GROUP BY user_id
"""


def weekly_risk_share(entries: DataFrame, staff: DataFrame, streak: int = 3) -> DataFrame:
    """Per ISO week of the local entry day, from the first week with an
    employee entry to the last: employees with at least one entry by the
    week's end, how many of them are flagged at risk at the week's end, and
    the share, for the manager's trend of the negative-streak alert.

    A user's flag flips on, off, on ..., so the number flagged at a moment is
    the running sum of +1 per turn-on and -1 per turn-off over all users; and
    the number with entries is the running count of first entries.  Both are
    small per-week series, so no per-user state is kept beyond the chunked
    replay of ``risk_transitions``."""
    emp = employees(staff).select(F.col("id").alias("user_id"))
    e = entries.select("user_id", "created_at").join(emp, "user_id", "left_semi")
    day_week = week_start(F.to_date("created_at"))
    flips = (risk_transitions(entries, staff, streak)
             .groupBy(day_week.alias("week_start"))
             .agg(F.sum(F.when(F.col("at_risk"), 1).otherwise(-1)).alias("net_flagged")))
    firsts = (e.groupBy("user_id").agg(F.min("created_at").alias("created_at"))
              .groupBy(day_week.alias("week_start")).agg(F.count(F.lit(1)).alias("new_users")))
    weeks = (e.agg(F.min(day_week).alias("lo"), F.max(day_week).alias("hi"))
             .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")))
    # One row per week: the running sums run over a few hundred rows at most.
    upto = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = (weeks.join(flips, "week_start", "left").join(firsts, "week_start", "left")
              .select("week_start",
                      F.sum(F.coalesce("new_users", F.lit(0))).over(upto).cast("bigint").alias("employees"),
                      F.sum(F.coalesce("net_flagged", F.lit(0))).over(upto).cast("bigint").alias("at_risk")))
    return series.withColumn("at_risk_share", F.col("at_risk") / F.col("employees"))


def risk_episodes(entries: DataFrame, staff: DataFrame, streak: int = 3) -> DataFrame:
    """Every period an employee spent flagged at risk: the entry that turned
    the flag on and its time, the entry that turned it off and its time
    (NULL while still at risk), and the length in whole days, for follow-up
    timeliness reports.  Only the flag flips, a small share of the entries,
    reach the per-user window that pairs each turn-on with the next turn-off."""
    flips = risk_transitions(entries, staff, streak)
    w = Window.partitionBy("user_id").orderBy("created_at", "entry_id")
    paired = (flips.withColumn("next_id", F.lead("entry_id").over(w))
              .withColumn("next_at", F.lead("created_at").over(w))
              .where(F.col("at_risk")))
    return paired.select(
        "user_id", F.col("entry_id").alias("start_entry_id"), F.col("created_at").alias("started_at"),
        F.col("next_id").alias("end_entry_id"), F.col("next_at").alias("ended_at"),
        F.datediff(F.to_date("next_at"), F.to_date("created_at")).alias("days"))

_FLIPS = "(" + RISK_TRANSITIONS_SQL + ")"

RISK_EPISODES_SQL = f"""
WITH t AS (SELECT *, lead(entry_id) OVER w AS next_id, lead(created_at) OVER w AS next_at
           FROM {_FLIPS} WINDOW w AS (PARTITION BY user_id ORDER BY created_at, entry_id))
SELECT user_id, entry_id AS start_entry_id, created_at AS started_at, next_id AS end_entry_id,
       next_at AS ended_at, CAST(CAST(next_at AS DATE) - CAST(created_at AS DATE) AS INTEGER) AS days
FROM t WHERE at_risk
"""

WEEKLY_RISK_SHARE_SQL = f"""
WITH e AS (SELECT user_id, created_at FROM mood_entries WHERE user_id IN (SELECT user_id FROM {_EMP})),
     wk AS (SELECT unnest(generate_series(min(CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE)),
                                          max(CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE)),
                                          INTERVAL 7 DAY)) AS week_start FROM e),
     f AS (SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start,
                  sum(CASE WHEN at_risk THEN 1 ELSE -1 END) AS net FROM {_FLIPS} GROUP BY 1),
     n AS (SELECT CAST(date_trunc('week', CAST(min(created_at) AS DATE)) AS DATE) AS week_start, user_id
           FROM e GROUP BY user_id),
     c AS (SELECT week_start, count(*) AS new_users FROM n GROUP BY 1),
     s AS (SELECT CAST(wk.week_start AS DATE) AS week_start,
                  sum(coalesce(c.new_users, 0)) OVER (ORDER BY wk.week_start) AS employees,
                  sum(coalesce(f.net, 0)) OVER (ORDER BY wk.week_start) AS at_risk
           FROM wk LEFT JOIN f ON f.week_start = CAST(wk.week_start AS DATE)
                   LEFT JOIN c ON c.week_start = CAST(wk.week_start AS DATE))
SELECT week_start, CAST(employees AS BIGINT) AS employees, CAST(at_risk AS BIGINT) AS at_risk,
       at_risk / employees AS at_risk_share
FROM s
"""


def mood_label_agreement(entries: DataFrame) -> DataFrame:
    """How often a day's newest mood read from text goes with each mood the
    user picked that day: days per pair and their share of the picked mood's.

    Copies can't change which entry is newest, so they need no dropping."""
    source = F.coalesce("source", F.lit("manual"))
    picked = (source == "manual") & F.col("emotion").isNull()
    newest = F.struct("created_at", "id")
    days = (entries.select("*", canonical_mood("sentiment").alias("mood")).where(F.col("mood").isNotNull())
            .groupBy("user_id", "mood_date")
            .agg(F.max_by(F.when(picked, F.col("mood")), F.when(picked, newest)).alias("picked_mood"),
                 F.max_by(F.when(source == "nlp", F.col("mood")), F.when(source == "nlp", newest)).alias("text_mood")))
    pairs = (days.where("picked_mood IS NOT NULL AND text_mood IS NOT NULL")
             .groupBy("picked_mood", "text_mood").agg(F.count("*").alias("days")))
    return pairs.withColumn("share", F.col("days") / F.sum("days").over(Window.partitionBy("picked_mood")))


MOOD_LABEL_AGREEMENT_SQL = f"""
WITH e AS (SELECT *, {_MOOD} AS mood FROM {_E}),
     p AS (SELECT * FROM e WHERE mood IS NOT NULL AND emotion IS NULL AND coalesce(source, 'manual') = 'manual'
           QUALIFY row_number() OVER (PARTITION BY user_id, mood_date ORDER BY created_at DESC, id DESC) = 1),
     t AS (SELECT * FROM e WHERE mood IS NOT NULL AND source = 'nlp'
           QUALIFY row_number() OVER (PARTITION BY user_id, mood_date ORDER BY created_at DESC, id DESC) = 1),
     c AS (SELECT p.mood AS picked_mood, t.mood AS text_mood, count(*) AS days
           FROM p JOIN t USING (user_id, mood_date) GROUP BY ALL)
SELECT *, days / sum(days) OVER (PARTITION BY picked_mood) AS share FROM c
"""
