"""Mood vocabulary and the canonical-mood expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import strip_ws

# Moods a user can pick, in display order.
MOODS = ["Amazing", "Happy", "Normal", "Sad", "Angry"]
# Moods that count towards a negative streak.
NEGATIVE_MOODS = ["Sad", "Angry"]
# Sentiment polarity of an analysed text -> stored mood.
POLARITY_TO_MOOD = {"Positive": "Happy", "Neutral": "Normal", "Negative": "Sad"}
# The six emotions of the roll-up, in tie-breaking order, with display emoji.
EMOTIONS = ["Happy", "Sad", "Stress", "Angry", "Fear", "Neutral"]
EMOTION_EMOJI = {"Happy": "😊", "Sad": "😢", "Stress": "😫", "Angry": "😡",
                 "Fear": "😨", "Neutral": "😐"}


def canonical_mood(sentiment: Column | str) -> Column:
    """Stored sentiment -> one of MOODS, ignoring case and surrounding white
    space; anything else (NULL, 'Positive 😊', ...) gives NULL."""
    c = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    by_lower = F.create_map(*[x for m in MOODS for x in (F.lit(m.lower()), F.lit(m))])
    return F.try_element_at(by_lower, F.lower(strip_ws(c)))


def is_negative(mood: Column) -> Column:
    """True for Sad or Angry; NULL and other moods are False (never NULL)."""
    return F.coalesce(mood.isin(*NEGATIVE_MOODS), F.lit(False))


def employees(staff: DataFrame) -> DataFrame:
    """Staff rows that are employees; legacy rows without a role default to employee."""
    return staff.where(F.col("role").isNull() | (F.col("role") == "employee"))


def canonical_emotion(label: Column) -> Column:
    """Free-form emotion label -> one of EMOTIONS (trimmed, any case) or NULL."""
    m = F.create_map(*[x for e in EMOTIONS for x in (F.lit(e.lower()), F.lit(e))])
    return F.try_element_at(m, F.lower(strip_ws(label)))
