"""One mood table for stored entries and journal posts, and every employee's
current state read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.lexicon import Lexicon
from ..functions.moods import is_negative
from ..functions.timefn import local_wall_time
from . import text as X
from .analysis import polarity_mood
from .moods import distinct_entries, employee_names, newest_per_user, type_mood_rows


def post_mood_rows(posts: DataFrame, lex: Lexicon, lowest_id: int, first_post: int) -> DataFrame:
    """One mood entry per usable post (posts already distinct), its mood read from the word lists.

    Ids count down from below ``lowest_id``, the smallest id taken so far, by the
    post's distance from ``first_post``, so no other entry has them."""
    usable = posts.where(X.blank_reason(F.col("text")).isNull())
    scored = X.with_sentiment(usable.withColumn("_words", T.words("text")), "_words", lex, "_scores")
    created = local_wall_time("posted_at")
    compound = F.col("_scores.compound")
    return type_mood_rows(scored.select(
        (F.lit(lowest_id - 1) - (F.col("post_id") - F.lit(first_post))).alias("id"), "post_id", "user_id",
        F.to_date(created).alias("mood_date"), created.alias("created_at"), polarity_mood(X.polarity(compound)).alias("sentiment"),
        F.lit(None).cast("string").alias("emotion"), compound.alias("compound_score"), F.lit(None).cast("double").alias("confidence"),
        F.col("text").alias("journal_text"), F.lit("nlp").alias("source"),
        F.lit(None).cast("map<string,double>").alias("emotion_scores")), "post_id")


def unmerged(entries: DataFrame, posts: DataFrame, table: DataFrame, lex: Lexicon) -> DataFrame:
    """Rows of the mood table for the entries and usable posts that ``table`` lacks.

    Entries are known by their id and posts by their post_id, so merging the
    same inputs again gives no rows."""
    stored = table.select("id", "post_id")
    entries = distinct_entries(entries.join(stored.where("post_id IS NULL"), "id", "left_anti"))
    posts = X.distinct_posts(posts.join(stored.where("post_id IS NOT NULL"), "post_id", "left_anti"))
    lowest = min(0, *(df.agg(F.min("id")).first()[0] or 0 for df in (entries.select("id"), stored)))
    first = posts.agg(F.min("post_id")).first()[0] or 0
    typed = type_mood_rows(entries.withColumn("post_id", F.lit(None).cast("long")), "post_id")
    return typed.unionByName(post_mood_rows(posts, lex, lowest, first))


def mood_overview(table: DataFrame, staff: DataFrame, streak: int = 3) -> DataFrame:
    """Every employee's entries, newest mood and risk flag.

    Newest means latest ``created_at``; on ties posts are newer than other
    entries, then the higher id counts.  Only the newest ``streak`` entries of a
    user are exchanged, next to one row of counts."""
    counts = table.groupBy("user_id").agg(F.count("*").alias("entries"), F.count("post_id").alias("journal_entries"))
    order = [F.desc("created_at"), F.col("post_id").isNotNull().desc(), F.coalesce("post_id", "id").desc()]
    newest = newest_per_user(table.select("user_id", "id", "post_id", "created_at", "mood"), streak, order=order)
    state = newest.groupBy("user_id").agg(
        F.min_by(F.struct("created_at", "mood"), "rn").alias("last"), F.count_if(is_negative(F.col("mood"))).alias("negative"))
    return (counts.join(state, "user_id").join(employee_names(staff), "user_id")
            .select("user_id", "username", "email", "entries", "journal_entries", F.col("last.created_at").alias("last_entry"),
                    F.col("last.mood").alias("last_mood"), (F.col("negative") == streak).alias("at_risk")))
