"""Runnable corpus, emotion, language and chat jobs over ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import load_lexicon
from ..operators import alerts as AL
from ..operators import chat as CH
from ..operators import emotions as E
from ..operators import language as L
from ..operators import text as X
from ..operators import themes as TH
from ..session import run_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table


def _posts(spark, base_dir):
    return read_table(spark, base_dir, "journal_posts")


def _lex(spark, base_dir):
    return load_lexicon(read_table(spark, base_dir, "lexicon"))


def sanitize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post with markup removed and cut to 8,000 characters."""
    return X.sanitize_corpus(_posts(spark, base_dir))


def reject_blank_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag blank posts and write the rejected ones to a rejects table."""
    out_dir = out_dir or run_dir(spark, "reject_blank_text")
    r = X.reject_blank_text(_posts(spark, base_dir))
    path = os.path.join(out_dir, "screened")
    write_table(r, path)
    stored = spark.read.schema("post_id BIGINT, rejected BOOLEAN, reason STRING").parquet(path)
    write_table(stored.where(F.col("rejected")), os.path.join(out_dir, "rejects"))
    return stored


def repair_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post with mis-encoded characters repaired, and the passes needed."""
    return X.repair_corpus(_posts(spark, base_dir), _lex(spark, base_dir))


def extract_emoji(spark: SparkSession, base_dir: str) -> DataFrame:
    """The emoji of every distinct post, in order, repeats kept."""
    return X.extract_emoji(_posts(spark, base_dir))


def scrub_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post without URLs, emails, mentions, hashtags and emoji."""
    return X.scrub_corpus(_posts(spark, base_dir))


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentences of every distinct post."""
    return X.split_sentences(_posts(spark, base_dir))


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tokens and word tokens of every distinct post."""
    return X.tokenize_corpus(_posts(spark, base_dir))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every language sample without its language's stop words."""
    return X.remove_stopwords(read_table(spark, base_dir, "language_samples"), _lex(spark, base_dir))


def translate_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every language sample translated word by word with the glossary."""
    return X.translate_corpus(read_table(spark, base_dir, "language_samples"), _lex(spark, base_dir))


def lemmatize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post with words replaced by their lemmas."""
    return X.lemmatize_corpus(_posts(spark, base_dir), _lex(spark, base_dir))


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment (compound score and polarity) of every distinct post."""
    return X.score_sentiment(_posts(spark, base_dir), _lex(spark, base_dir))


def keyword_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quick keyword sentiment of every distinct post."""
    return X.keyword_sentiment(_posts(spark, base_dir))


def flag_crisis_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post with its crisis flag and first crisis phrase."""
    return X.flag_crisis_text(_posts(spark, base_dir))


def frequent_terms(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words over all posts, with their counts."""
    return X.frequent_terms(_posts(spark, base_dir), k)


def score_emotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fine emotion-label scores of every distinct post from the emotion word list."""
    return E.score_emotions(_posts(spark, base_dir), _lex(spark, base_dir))


def roll_up_emotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-emotion roll-up of every text's classifier scores."""
    return E.roll_up_emotions(read_table(spark, base_dir, "fine_emotions"))


def score_with_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fine-label scores from the stand-in keyword classifier (swap in any
    classifier factory with ``operators.emotions.score_with_model``)."""
    lex = _lex(spark, base_dir)
    return E.score_with_model(_posts(spark, base_dir), lambda: E.KeywordEmotionModel(lex))


def annotator_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotated post: majority emotion and agreement."""
    return E.annotator_agreement(read_table(spark, base_dir, "emotion_annotations"))


def evaluate_emotion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per emotion: precision, recall and F1 of the roll-up against the annotators."""
    return E.evaluate_emotion_model(read_table(spark, base_dir, "fine_emotions"),
                                    read_table(spark, base_dir, "emotion_annotations"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the held-out samples and of every distinct post."""
    return L.identify_languages(read_table(spark, base_dir, "language_samples"), _posts(spark, base_dir))


def journal_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and distinct authors per detected language."""
    return L.journal_language_mix(read_table(spark, base_dir, "language_samples"), _posts(spark, base_dir))


def build_chat_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reply model's context for every non-blank user chat turn."""
    return CH.build_chat_context(read_table(spark, base_dir, "chat_messages"))


def triage_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route of every user chat turn: blank, crisis or model."""
    return CH.triage_chats(read_table(spark, base_dir, "chat_messages"))


def crisis_followup_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged posts and chat turns with names and earlier flags, for follow-up."""
    return AL.crisis_followup_queue(_posts(spark, base_dir), read_table(spark, base_dir, "chat_messages"),
                                    read_table(spark, base_dir, "staff"))


def journal_themes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per theme of the journal posts, its typical words, posts and authors;
    which post has which theme is written to a table."""
    assigned, report = TH.journal_themes(_posts(spark, base_dir))
    write_table(assigned, os.path.join(out_dir or run_dir(spark, "journal_themes"), "post_themes"))
    return report
