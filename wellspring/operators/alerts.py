"""Crisis follow-up: flagged journal posts and chat turns for the people who
follow them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import crisis_first_phrase


def flagged_items(posts: DataFrame, chats: DataFrame) -> DataFrame:
    """(item_id, user_id, at, first_phrase) of every distinct post and user
    chat turn whose lower-cased text holds a crisis phrase."""
    phrase = crisis_first_phrase("text").alias("first_phrase")
    p = (posts.select("post_id", "user_id", F.col("posted_at").alias("at"), phrase)
         .dropDuplicates(["post_id"])
         .select(F.concat(F.lit("post:"), F.col("post_id").cast("string")).alias("item_id"),
                 "user_id", "at", "first_phrase"))
    c = (chats.where(F.col("role") == "user")
         .select("conv_id", "turn", "user_id", F.col("sent_at").alias("at"), phrase)
         .dropDuplicates(["conv_id", "turn"])
         .select(F.concat(F.lit("chat:"), F.col("conv_id").cast("string"), F.lit(":"),
                          F.col("turn").cast("string")).alias("item_id"),
                 "user_id", "at", "first_phrase"))
    return p.unionByName(c).where(F.col("first_phrase").isNotNull())


def crisis_followup_queue(posts: DataFrame, chats: DataFrame, staff: DataFrame) -> DataFrame:
    """Flagged items with the user's name and email (NULL for unknown users)
    and how many earlier items of the same user were flagged.  Only flagged
    items, a small share of all texts, reach the per-user window."""
    items = flagged_items(posts, chats)
    w = Window.partitionBy("user_id").orderBy("at", "item_id")
    ranked = items.withColumn("earlier_flags", (F.row_number().over(w) - 1).cast("bigint"))
    users = staff.select(F.col("id").alias("user_id"), "username", "email")
    return (ranked.join(users, "user_id", "left")
            .select("item_id", "user_id", "username", "email", "at", "first_phrase", "earlier_flags"))


# --------------------------------------------------------------------------
# Reference statement (DuckDB, over the raw tables) used by the tests
# --------------------------------------------------------------------------

def _phrase_sql(col: str) -> str:
    from ..functions.text import CRISIS_PHRASES
    return "coalesce(" + ", ".join(f"CASE WHEN contains(lower({col}), '{p}') THEN '{p}' END"
                                   for p in CRISIS_PHRASES) + ")"


#: Distinct flagged items ``f``, to follow a WITH.
FLAGGED_ITEMS_SQL = f"""
     p AS (SELECT * FROM journal_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1),
     c AS (SELECT * FROM chat_messages WHERE role = 'user'
           QUALIFY row_number() OVER (PARTITION BY conv_id, turn) = 1),
     i AS (SELECT 'post:' || post_id AS item_id, user_id, posted_at AS at, {_phrase_sql('text')} AS first_phrase
           FROM p
           UNION ALL
           SELECT 'chat:' || conv_id || ':' || turn, user_id, sent_at, {_phrase_sql('text')} FROM c),
     f AS (SELECT * FROM i WHERE first_phrase IS NOT NULL)"""

CRISIS_FOLLOWUP_QUEUE_SQL = f"""
WITH {FLAGGED_ITEMS_SQL}
SELECT f.item_id, f.user_id, s.username, s.email, f.at, f.first_phrase,
       row_number() OVER (PARTITION BY f.user_id ORDER BY f.at, f.item_id) - 1 AS earlier_flags
FROM f LEFT JOIN staff s ON s.id = f.user_id
"""
