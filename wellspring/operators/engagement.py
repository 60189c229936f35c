"""Engagement: whether people stay with the service, and whether those who
wrote of a crisis come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sqltext import sql_local
from ..functions.timefn import instant_micros_from_local, local_wall_time, month_start
from .alerts import FLAGGED_ITEMS_SQL, flagged_items

DAY_MICROS = 86_400_000_000


def followup_response_times(posts: DataFrame, chats: DataFrame, entries: DataFrame,
                            responses: DataFrame) -> DataFrame:
    """For each flagged post or chat turn, the user's next mood entry or
    check-in and the whole seconds until then (both NULL if none follows).

    The next response is looked for within the item's day and, failing that,
    in the user's next day with responses, so that a busy user's history is
    spread over its days."""
    items = flagged_items(posts, chats).select("item_id", "user_id", F.unix_micros("at").alias("t"))
    answers = (entries.select("user_id", instant_micros_from_local("created_at").alias("t"))
               .unionByName(responses.select("user_id", F.unix_micros("submitted_at").alias("t")))
               .join(items.select("user_id").distinct(), "user_id", "left_semi"))
    events = (items.withColumn("answer", F.lit(None).cast("bigint"))
              .unionByName(answers.withColumn("answer", F.col("t")), allowMissingColumns=True)
              .withColumn("day", F.floor(F.col("t") / DAY_MICROS)))
    after = Window.partitionBy("user_id", "day").orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, -1)
    same_day = events.withColumn("next", F.min("answer").over(after)).where("item_id IS NOT NULL")
    later_days = Window.partitionBy("user_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = (events.groupBy("user_id", "day").agg(F.min("answer").alias("first"))
             .select("user_id", "day", F.min("first").over(later_days).alias("later")))
    found = F.coalesce("next", "later")
    return (same_day.join(later, ["user_id", "day"], "left")
            .select("item_id", "user_id", F.timestamp_micros("t").alias("flagged_at"),
                    F.timestamp_micros(found).alias("next_at"),
                    F.floor((found - F.col("t")) / 1_000_000).alias("seconds_to_next")))


def retention_cohorts(entries: DataFrame, posts: DataFrame, responses: DataFrame, chats: DataFrame) -> DataFrame:
    """By local month of first activity, the users still active in each later month.

    Every activity counts, whatever its content.  A user's activities shrink
    to distinct months before anything is exchanged."""
    def months(rows: DataFrame, local_time) -> DataFrame:
        return rows.select("user_id", month_start(F.to_date(local_time)).alias("month"))

    active = (months(entries, F.col("created_at"))
              .unionByName(months(posts, local_wall_time("posted_at")))
              .unionByName(months(responses, local_wall_time("submitted_at")))
              .unionByName(months(chats.where("role = 'user'"), local_wall_time("sent_at")))
              .where("month IS NOT NULL").distinct())
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"))
              .agg(F.count("*").alias("active_users")))
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_users") / F.col("cohort_size")))


# --------------------------------------------------------------------------
# Reference statements (DuckDB, over the raw tables) used by the tests
# --------------------------------------------------------------------------

FOLLOWUP_RESPONSE_TIMES_SQL = f"""
WITH {FLAGGED_ITEMS_SQL},
     r AS (SELECT user_id, epoch_us(created_at) - 19800000000 AS t FROM mood_entries
           UNION ALL SELECT user_id, epoch_us(submitted_at) FROM checkin_answers),
     n AS (SELECT f.item_id, f.user_id, f.at AS flagged_at, min(r.t) AS t
           FROM f LEFT JOIN r ON r.user_id = f.user_id AND r.t > epoch_us(f.at) GROUP BY ALL)
SELECT item_id, user_id, flagged_at, flagged_at + to_microseconds(t - epoch_us(flagged_at)) AS next_at,
       (t - epoch_us(flagged_at)) // 1000000 AS seconds_to_next
FROM n
"""

RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT user_id, created_at AS stamp FROM mood_entries
           UNION ALL SELECT user_id, {sql_local('posted_at')} FROM journal_posts
           UNION ALL SELECT user_id, {sql_local('submitted_at')} FROM checkin_answers
           UNION ALL SELECT user_id, {sql_local('sent_at')} FROM chat_messages WHERE role = 'user'),
     m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', stamp) AS DATE) AS month FROM a WHERE stamp IS NOT NULL),
     c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_no,
       count(*) AS active_users, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY ALL
"""
