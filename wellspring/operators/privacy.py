"""Deleting everything the service holds about a person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rows of each table name their person.
BY_USER = ["mood_entries", "journal_posts", "checkin_answers", "chat_messages"]
BY_POST = ["fine_emotions", "emotion_annotations"]
TABLES = ["staff", *BY_USER, *BY_POST, "uploads"]

ERASE_USER_DATA_SQL = """
WITH gone AS (SELECT id AS user_id, email FROM staff
              WHERE id IN (SELECT user_id FROM account_requests WHERE kind = 'delete')),
posts AS (SELECT DISTINCT user_id, post_id AS text_id FROM journal_posts WHERE user_id IN (SELECT user_id FROM gone)),
gone_rows AS (
  SELECT user_id, 'staff' AS table_name FROM gone
  UNION ALL SELECT user_id, 'mood_entries' FROM mood_entries
  UNION ALL SELECT user_id, 'journal_posts' FROM journal_posts
  UNION ALL SELECT user_id, 'checkin_answers' FROM checkin_answers
  UNION ALL SELECT user_id, 'chat_messages' FROM chat_messages
  UNION ALL SELECT user_id, 'fine_emotions' FROM fine_emotions JOIN posts USING (text_id)
  UNION ALL SELECT user_id, 'emotion_annotations' FROM emotion_annotations JOIN posts USING (text_id)
  UNION ALL SELECT user_id, 'uploads' FROM uploads JOIN gone ON uploaded_by = email
            WHERE email NOT IN (SELECT email FROM staff WHERE email IS NOT NULL AND id NOT IN (SELECT user_id FROM gone)))
SELECT user_id, table_name, count(*) AS n_rows FROM gone_rows WHERE user_id IN (SELECT user_id FROM gone) GROUP BY ALL
"""


def erased_people(staff: DataFrame, requests: DataFrame) -> DataFrame:
    """``user_id, email`` of staff rows with a deletion request.

    ``email`` is NULL if a staff row that stays has the same one: its uploads stay."""
    asked = requests.where((F.col("kind") == "delete") & F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    stays = staff.join(asked, "id", "left_anti").where("email IS NOT NULL").select("email", F.lit(True).alias("stays")).distinct()
    return (staff.join(asked, "id", "left_semi").join(stays, "email", "left")
            .select(F.col("id").alias("user_id"), F.when(F.col("stays").isNull(), F.col("email")).alias("email")))


def owned_keys(people: DataFrame, posts: DataFrame) -> dict[str, DataFrame]:
    """Per table, ``user_id`` and the key by which rows of ``people`` are found."""
    users = people.select("user_id")
    own_posts = posts.select("user_id", F.col("post_id").alias("text_id")).join(users, "user_id", "left_semi").distinct()
    emails = people.where("email IS NOT NULL").select("user_id", F.col("email").alias("uploaded_by"))
    return ({"staff": users.select("user_id", F.col("user_id").alias("id"))} | {t: users for t in BY_USER}
            | {t: own_posts for t in BY_POST} | {"uploads": emails})


def without_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` that belong to none of ``keys``; all others stay as they are."""
    key = _key(keys)
    return table.join(keys.select(key).distinct(), key, "left_anti").select(table.columns)


def removed_rows(tables: dict[str, DataFrame], keys: dict[str, DataFrame]) -> DataFrame:
    """Rows removed per person and table, copies included: ``user_id, table_name, n_rows``."""
    parts = []
    for name, owned in keys.items():
        # Counted by key first, so that a person's many rows meet the join as one.
        counts = tables[name].groupBy(_key(owned)).agg(F.count("*").alias("n"))
        parts.append(counts.join(owned, _key(owned)).groupBy("user_id").agg(F.sum("n").alias("n_rows"))
                     .select("user_id", F.lit(name).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def _key(keys: DataFrame) -> str:
    return next((c for c in keys.columns if c != "user_id"), "user_id")
