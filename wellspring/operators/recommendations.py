"""Which kind of support helped people with the same main worry most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .checkins import SCORE_AND_STORE_CHECKINS_SQL

# Answers to the question for the main factor, and to the one for the preferred
# support in the order in which equal outcomes are recommended.
MAIN_FACTORS = ["Work/Studies", "Relationships", "Financial concerns", "Health", "Family", "Sleep/Fatigue",
                "Personal concerns", "Nothing specific", "Other"]
SUPPORTS = ["Breathing/Relaxation Exercise", "Journaling Prompt", "Motivational Content", "Cognitive Reframing",
            "Mindfulness Activity", "Professional Support Information"]


def _answer(key: str) -> Column:
    return F.try_element_at("answers", F.lit(key))


def score_changes(scored: DataFrame) -> DataFrame:
    """``user_id, answers, change``: how each scored check-in's total moved until the user's next one.

    Check-ins are paired inside days, and a day's last with the first of the
    next day that has any, so a user with a long history isn't sorted in one place."""
    at = F.struct("submitted_at", "response_id")
    days = scored.where("total_score IS NOT NULL").select("user_id", "answers", "total_score", at.alias("at"),
                                                          F.to_date("submitted_at").alias("day"))
    first = days.groupBy("user_id", "day").agg(F.min_by("total_score", "at").alias("first_score"))
    later = first.select("user_id", "day", F.lead("first_score").over(Window.partitionBy("user_id").orderBy("day")).alias("later_score"))
    following = F.lead("total_score").over(Window.partitionBy("user_id", "day").orderBy("at"))
    return (days.withColumn("next_score", following).join(later, ["user_id", "day"])
            .select("user_id", "answers", (F.coalesce("next_score", "later_score") - F.col("total_score")).alias("change"))
            .where("change IS NOT NULL"))


def support_outcomes(scored: DataFrame) -> DataFrame:
    """Per main factor and support, the mean change after check-ins with both: ``main_factor, support, outcome, n_cases``."""
    return (score_changes(scored)
            .select(_answer("q4_main_factor").alias("main_factor"), _answer("q7_support_pref").alias("support"), "change")
            .where(F.col("main_factor").isin(MAIN_FACTORS) & F.col("support").isin(SUPPORTS))
            .groupBy("main_factor", "support").agg(F.avg("change").alias("outcome"), F.count("*").alias("n_cases")))


def recommend_support(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The support with the best outcome for the main factor that each consenting user named last."""
    place = F.array_position(F.array(*map(F.lit, SUPPORTS)), F.col("support"))
    best = outcomes.groupBy("main_factor").agg(F.max_by(F.struct("support", "outcome", "n_cases"), F.struct("outcome", -place)).alias("best"))
    newest = responses.groupBy("user_id").agg(F.max_by("answers", F.struct("submitted_at", "response_id")).alias("answers"))
    return (newest.where(_answer("q12_personalize") == "Yes").select("user_id", _answer("q4_main_factor").alias("main_factor"))
            .join(best, "main_factor")
            .select("user_id", "main_factor", "best.support", F.col("best.outcome").alias("expected_change"), "best.n_cases"))


def _listed(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


RECOMMEND_SUPPORT_SQL = f"""
WITH scored AS ({SCORE_AND_STORE_CHECKINS_SQL}),
changes AS (
  SELECT answers['q4_main_factor'] AS main_factor, answers['q7_support_pref'] AS support,
         lead(total_score) OVER (PARTITION BY user_id ORDER BY submitted_at, response_id) - total_score AS change
  FROM scored WHERE total_score IS NOT NULL),
outcomes AS (
  SELECT main_factor, support, avg(change) AS expected_change, count(*) AS n_cases FROM changes
  WHERE change IS NOT NULL AND main_factor IN ({_listed(MAIN_FACTORS)}) AND support IN ({_listed(SUPPORTS)}) GROUP BY ALL),
best AS (SELECT * FROM outcomes QUALIFY row_number() OVER (
  PARTITION BY main_factor ORDER BY expected_change DESC, list_position([{_listed(SUPPORTS)}], support)) = 1),
newest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, response_id DESC) = 1)
SELECT user_id, main_factor, support, expected_change, n_cases
FROM newest JOIN best ON main_factor = answers['q4_main_factor'] WHERE answers['q12_personalize'] = 'Yes'
"""
