"""Questionnaire check-ins: scoring, histories, team feeds and reports.

Answers arrive as a map from question key to the chosen option text.  Times
are UTC instants; reports use local wall time (UTC+05:30).  Rows sharing a
``response_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.moods import employees
from ..functions.sqltext import SQL_EMPLOYEES as _EMP
from ..functions.sqltext import SQL_RESPONSES as _R
from ..functions.sqltext import SQL_WS, sql_local
from ..functions.timefn import instant_from_local, local_wall_time, week_start
from ..functions.text import strip_ws
from .moods import employee_names, newest_per_user

# Scored questions, in scoring order, with their options from worst to best
# answer position 1..5, and whether the points are reversed (6 - position).
SCORED_QUESTIONS: list[tuple[str, list[str], bool]] = [
    ("q2_overall_mood", ["1 - Very Poor", "2 - Poor", "3 - Average", "4 - Good", "5 - Excellent"], False),
    ("q3_stress", ["Not stressed", "Slightly stressed", "Moderately stressed", "Highly stressed",
                   "Extremely stressed"], True),
    ("q5_energy", ["Very Low", "Low", "Moderate", "High", "Very High"], False),
    ("q6_sleep", ["Very Poor", "Poor", "Average", "Good", "Very Good"], False),
    ("q9_negative_freq", ["Never", "Rarely", "Sometimes", "Often", "Very Often"], True),
    ("q10_confidence", ["Not confident", "Slightly confident", "Moderately confident",
                        "Very confident", "Extremely confident"], False),
]
MAX_SCORE = 30
# Wellness bands: lowest total of each band, best band first.
CATEGORY_BANDS = [(24, "Thriving"), (18, "Doing Well"), (12, "Needs Attention")]
LOWEST_CATEGORY = "At Risk"

WANT_TO_TALK_KEY = "q8_want_to_talk"
OVERALL_MOOD_KEY = "q2_overall_mood"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response id (copies are equal rows)."""
    return responses.dropDuplicates(["response_id"])


def wants_to_talk(answers: Column | str = "answers") -> Column:
    """The answer to the wish-to-talk question as given, or NULL."""
    a = F.col(answers) if isinstance(answers, str) else answers
    return F.try_element_at(a, F.lit(WANT_TO_TALK_KEY))


def _item_points(answers: Column, key: str, options: list[str], reversed_: bool) -> Column:
    pos = F.array_position(F.array(*[F.lit(o) for o in options]), F.try_element_at(answers, F.lit(key)))
    pos = F.nullif(pos, F.lit(0))
    return (F.lit(6) - pos) if reversed_ else pos


def score_checkins(responses: DataFrame) -> DataFrame:
    """Score, band and stamp each distinct response.

    A missing or unknown scored answer leaves total and category NULL and
    names the first such question in ``error``."""
    r = distinct_responses(responses)
    answers = F.col("answers")
    points = [_item_points(answers, k, opts, rev).alias(k) for k, opts, rev in SCORED_QUESTIONS]
    r = r.withColumn("points", F.struct(*points))
    total = sum(F.col(f"points.{k}") for k, _, _ in SCORED_QUESTIONS)
    error = F.coalesce(*[F.when(F.col(f"points.{k}").isNull(), F.lit(k)) for k, _, _ in SCORED_QUESTIONS])
    category = F.lit(LOWEST_CATEGORY)
    for low, name in reversed(CATEGORY_BANDS):
        category = F.when(total >= low, F.lit(name)).otherwise(category)
    return r.select(
        "response_id", "user_id", local_wall_time("submitted_at").alias("submitted_at"), "answers",
        total.cast("int").alias("total_score"), F.lit(MAX_SCORE).cast("int").alias("max_score"),
        F.when(total.isNotNull(), category).alias("category"),
        wants_to_talk().alias("wants_to_talk"), error.alias("error"))


def questionnaire_history(responses: DataFrame, limit: int = 100) -> DataFrame:
    """Every user's newest ``limit`` responses, numbered from 1."""
    order = [F.col("submitted_at").desc(), F.col("response_id").desc()]
    top = newest_per_user(responses, limit, order=order)
    return top.select("user_id", "rn", "response_id",
                      local_wall_time("submitted_at").alias("submitted_at"), "answers",
                      wants_to_talk().alias("wants_to_talk"))


def _employee_responses_since(responses: DataFrame, staff: DataFrame, since_local: str) -> DataFrame:
    since = instant_from_local(F.lit(since_local).cast("timestamp_ntz"))
    recent = responses.where(F.col("submitted_at") >= since)  # on the stored column, so the scan can skip
    return distinct_responses(recent).join(employee_names(staff), "user_id")


def team_questionnaire_feed(responses: DataFrame, staff: DataFrame,
                            since_local: str = "2025-12-01 12:00:00") -> DataFrame:
    """Employees' responses with local time at or after ``since_local``."""
    r = _employee_responses_since(responses, staff, since_local)
    return r.select("response_id", "user_id", "username", "email",
                    local_wall_time("submitted_at").alias("submitted_at"), "answers",
                    wants_to_talk().alias("wants_to_talk"))


TEAM_QUESTIONS = ["q4_main_factor", "q7_support_pref"]


def team_answer_counts(responses: DataFrame, staff: DataFrame,
                       since_local: str = "2025-12-01 12:00:00",
                       questions: list[str] | None = None) -> DataFrame:
    """Anonymous counts, shares and dense ranks of the answers to the
    team questions (main stress factor, support preference)."""
    questions = questions or TEAM_QUESTIONS
    r = _employee_responses_since(responses, staff, since_local).select("answers")
    pairs = F.array(*[F.struct(F.lit(q).alias("question"),
                               F.try_element_at("answers", F.lit(q)).alias("answer"))
                      for q in questions])
    counts = (r.select(F.inline(pairs)).where(F.col("answer").isNotNull())
              .groupBy("question", "answer").agg(F.count(F.lit(1)).alias("n")))
    per_q = Window.partitionBy("question")
    return counts.select(
        "question", "answer", "n", (F.col("n") / F.sum("n").over(per_q)).alias("share"),
        F.dense_rank().over(per_q.orderBy(F.col("n").desc())).cast("int").alias("rank"))


def weekly_checkin_trend(responses: DataFrame) -> DataFrame:
    """Per local ISO week: responses, wishes to talk, mean overall-mood rating."""
    r = distinct_responses(responses)
    local_day = F.to_date(local_wall_time("submitted_at"))
    talk = wants_to_talk()
    overall_opts = SCORED_QUESTIONS[0][1]
    rating = F.nullif(F.array_position(F.array(*[F.lit(o) for o in overall_opts]),
                                       F.try_element_at("answers", F.lit(OVERALL_MOOD_KEY))), F.lit(0))
    return (r.groupBy(week_start(local_day).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(talk == "Yes").alias("want_to_talk_yes"),
                 F.count_if(talk == "Maybe").alias("want_to_talk_maybe"),
                 F.avg(rating).alias("avg_overall_mood")))


def checkin_answer_coverage(responses: DataFrame) -> DataFrame:
    """Per answer key: responses holding it, how many of those are blank,
    and how many responses lack it."""
    total = distinct_responses(responses.select("response_id")).agg(F.count(F.lit(1))).scalar()
    blank = F.col("value").isNull() | (strip_ws(F.col("value")) == F.lit(""))
    return (distinct_responses(responses).select(F.explode("answers").alias("answer_key", "value"))
            .groupBy("answer_key").agg(F.count(F.lit(1)).alias("present"), F.count_if(blank).alias("blank"))
            .withColumn("missing", total - F.col("present")))


# --------------------------------------------------------------------------
# Reference statements (DuckDB, over the raw tables) used by the tests
# --------------------------------------------------------------------------

_LOCAL = sql_local("submitted_at")

QUESTIONNAIRE_HISTORY_SQL = f"""
SELECT user_id, CAST(rn AS INTEGER) AS rn, response_id, submitted_at, answers, wants_to_talk FROM (
  SELECT user_id, response_id, {_LOCAL} AS submitted_at, answers,
         answers['q8_want_to_talk'] AS wants_to_talk,
         row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, response_id DESC) AS rn
  FROM {_R}) WHERE rn <= 100
"""

TEAM_QUESTIONNAIRE_FEED_SQL = f"""
SELECT r.response_id, r.user_id, e.username, e.email, {_LOCAL} AS submitted_at, r.answers,
       r.answers['q8_want_to_talk'] AS wants_to_talk
FROM {_R} r JOIN {_EMP} e USING (user_id)
WHERE {_LOCAL} >= TIMESTAMP '2025-12-01 12:00:00'
"""

TEAM_ANSWER_COUNTS_SQL = f"""
WITH r AS (SELECT r.answers FROM {_R} r JOIN {_EMP} e USING (user_id)
           WHERE {_LOCAL} >= TIMESTAMP '2025-12-01 12:00:00'),
     a AS (SELECT 'q4_main_factor' AS question, answers['q4_main_factor'] AS answer FROM r
           UNION ALL SELECT 'q7_support_pref', answers['q7_support_pref'] FROM r),
     c AS (SELECT question, answer, count(*) AS n FROM a WHERE answer IS NOT NULL GROUP BY ALL)
SELECT question, answer, n, n / sum(n) OVER (PARTITION BY question) AS share,
       CAST(dense_rank() OVER (PARTITION BY question ORDER BY n DESC) AS INTEGER) AS rank
FROM c
"""

WEEKLY_CHECKIN_TREND_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('week', CAST({_LOCAL} AS DATE)) AS DATE) AS week_start,
                  answers['q8_want_to_talk'] AS talk,
                  CASE answers['q2_overall_mood'] WHEN '1 - Very Poor' THEN 1 WHEN '2 - Poor' THEN 2
                       WHEN '3 - Average' THEN 3 WHEN '4 - Good' THEN 4 WHEN '5 - Excellent' THEN 5
                  END AS rating
           FROM {_R})
SELECT week_start, count(*) AS responses, count(*) FILTER (WHERE talk = 'Yes') AS want_to_talk_yes,
       count(*) FILTER (WHERE talk = 'Maybe') AS want_to_talk_maybe, avg(rating) AS avg_overall_mood
FROM r GROUP BY week_start
"""

CHECKIN_ANSWER_COVERAGE_SQL = f"""
WITH r AS (SELECT * FROM {_R}),
     kv AS (SELECT unnest(map_keys(answers)) AS k, unnest(map_values(answers)) AS v FROM r)
SELECT k AS answer_key, count(*) AS present,
       count(*) FILTER (WHERE v IS NULL OR trim(v, '{SQL_WS}') = '') AS blank,
       (SELECT count(*) FROM r) - count(*) AS missing
FROM kv GROUP BY k
"""


def _points_sql(key: str, options: list[str], reversed_: bool) -> str:
    cases = " ".join(f"WHEN '{o}' THEN {(6 - i) if reversed_ else i}"
                     for i, o in enumerate(options, start=1))
    return f"CASE answers['{key}'] {cases} END"


_POINTS = ", ".join(f"{_points_sql(k, o, r)} AS {k}" for k, o, r in SCORED_QUESTIONS)
_TOTAL = " + ".join(k for k, _, _ in SCORED_QUESTIONS)
_FIRST_MISSING = "coalesce(" + ", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END"
                                         for k, _, _ in SCORED_QUESTIONS) + ")"

SCORE_AND_STORE_CHECKINS_SQL = f"""
WITH p AS (SELECT *, {_POINTS} FROM {_R}),
     t AS (SELECT *, {_TOTAL} AS total FROM p)
SELECT response_id, user_id, {_LOCAL} AS submitted_at, answers, CAST(total AS INTEGER) AS total_score,
       CAST(30 AS INTEGER) AS max_score,
       CASE WHEN total >= 24 THEN 'Thriving' WHEN total >= 18 THEN 'Doing Well'
            WHEN total >= 12 THEN 'Needs Attention' WHEN total IS NOT NULL THEN 'At Risk' END AS category,
       answers['q8_want_to_talk'] AS wants_to_talk, {_FIRST_MISSING} AS error
FROM t
"""


UNSCORED = "Unscored"


def checkin_category_mix(responses: DataFrame, staff: DataFrame) -> DataFrame:
    """Per local ISO week: employees' check-ins in each wellness category
    ('Unscored' when an answer was missing or unknown) and the share of the
    week's check-ins, for the manager overview.  No user columns appear."""
    emp = employees(staff).select(F.col("id").alias("user_id"))
    scored = score_checkins(responses.join(emp, "user_id", "left_semi"))
    w = (scored.select(week_start(F.to_date("submitted_at")).alias("week_start"),
                       F.coalesce("category", F.lit(UNSCORED)).alias("category"))
         .groupBy("week_start", "category").agg(F.count(F.lit(1)).alias("n")))
    return w.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("week_start")))

CHECKIN_CATEGORY_MIX_SQL = f"""
WITH s AS ({SCORE_AND_STORE_CHECKINS_SQL}),
     e AS (SELECT CAST(date_trunc('week', CAST(submitted_at AS DATE)) AS DATE) AS week_start,
                  coalesce(category, '{UNSCORED}') AS category
           FROM s WHERE user_id IN (SELECT user_id FROM {_EMP})),
     c AS (SELECT week_start, category, count(*) AS n FROM e GROUP BY ALL)
SELECT week_start, category, n, n / sum(n) OVER (PARTITION BY week_start) AS share FROM c
"""


def scored_checkin_history(stored: DataFrame) -> DataFrame:
    """Every user's scored check-ins in the questionnaire table, numbered from
    the newest.  Numbers are given day by day and moved on by what later days
    hold, so a user with a long history isn't sorted in one place."""
    day = F.to_date("submitted_at").alias("day")
    scored = stored.where("error IS NULL").select("*", day)
    later_days = Window.partitionBy("user_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = (scored.groupBy("user_id", "day").agg(F.count("*").alias("n"))
             .select("user_id", "day", F.coalesce(F.sum("n").over(later_days), F.lit(0)).alias("later")))
    newest = Window.partitionBy("user_id", "day").orderBy(F.col("submitted_at").desc(), F.col("response_id").desc())
    return (scored.withColumn("place", F.row_number().over(newest)).join(later, ["user_id", "day"])
            .select("user_id", (F.col("later") + F.col("place")).cast("int").alias("rn"), "response_id", "submitted_at",
                    "answers", "total_score", "max_score", "category", "wants_to_talk"))


def scored_team_checkin_feed(stored: DataFrame, staff: DataFrame,
                             since_local: str = "2025-12-01 12:00:00") -> DataFrame:
    """Employees' scored check-ins in the questionnaire table at or after
    ``since_local`` (local time), with names."""
    recent = stored.where((F.col("submitted_at") >= F.lit(since_local).cast("timestamp_ntz")) & F.col("error").isNull())
    return (recent.join(employee_names(staff), "user_id")
            .select("response_id", "user_id", "username", "email", "submitted_at", "answers", "total_score",
                    "max_score", "category", "wants_to_talk"))


SCORED_CHECKIN_HISTORY_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, response_id DESC) AS INTEGER) AS rn,
       response_id, submitted_at, answers, total_score, max_score, category, wants_to_talk
FROM ({SCORE_AND_STORE_CHECKINS_SQL}) WHERE error IS NULL
"""

SCORED_TEAM_CHECKIN_FEED_SQL = f"""
SELECT response_id, user_id, username, email, submitted_at, answers, total_score, max_score, category, wants_to_talk
FROM ({SCORE_AND_STORE_CHECKINS_SQL}) JOIN {_EMP} USING (user_id)
WHERE error IS NULL AND submitted_at >= TIMESTAMP '2025-12-01 12:00:00'
"""
