"""Chat turns: context assembly for the reply model and crisis triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T

# The fixed reply sent instead of a model answer when a message mentions
# self-harm.  A parameter of ``triage_chats``; this is the default wording.
DEFAULT_CRISIS_REPLY = (
    "It sounds like you are going through something very painful. You do not have to face "
    "it alone: please reach out right now to someone you trust, your local emergency number "
    "or a crisis helpline.")


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn) (copies are equal rows)."""
    return turns.dropDuplicates(["conv_id", "turn"])


def build_chat_context(turns: DataFrame) -> DataFrame:
    """For every non-blank user turn: the stripped message and the earlier
    non-empty user and assistant turns of the conversation, in turn order.

    The history of turn n holds up to n-1 turns, so the output of a
    conversation grows with the square of its length; the window itself
    streams over the conversation in turn order."""
    t = distinct_turns(turns)
    w = (Window.partitionBy("conv_id").orderBy("turn")
         .rowsBetween(Window.unboundedPreceding, -1))
    keep = F.col("role").isin("user", "assistant") & F.col("text").isNotNull() & (F.col("text") != "")
    history = F.collect_list(F.when(keep, F.struct(F.col("role"), F.col("text").alias("content")))).over(w)
    t = t.withColumn("history", history)
    usable = (F.col("role") == "user") & F.col("text").isNotNull() & ~T.is_blank_after_markup("text")
    return t.where(usable).select("conv_id", F.col("turn").cast("int").alias("turn"),
                                  T.strip_ws("text").alias("message"), "history")


def triage_chats(turns: DataFrame, crisis_reply: str = DEFAULT_CRISIS_REPLY) -> DataFrame:
    """Route every user turn: 'blank', 'crisis' (fixed reply) or 'model'."""
    status = (F.when(F.col("role") != "user", F.lit(None))
              .when(F.col("text").isNull() | T.is_blank_after_markup("text"), F.lit("blank"))
              .when(T.crisis_first_phrase("text").isNotNull(), F.lit("crisis"))
              .otherwise(F.lit("model")))
    t = distinct_turns(turns.select("conv_id", "turn", "role", "user_id", status.alias("status")))
    return t.where(F.col("role") == "user").select("conv_id", F.col("turn").cast("int").alias("turn"), "user_id", "status",
                    (F.col("status") == "crisis").alias("flagged"),
                    F.when(F.col("status") == "crisis", F.lit(crisis_reply)).alias("reply"))
