"""Text cleaning and screening on hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellspring.functions import text as T
from wellspring.operators import text as X


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


def test_scrub_example(spark):
    assert one(spark, T.scrub, "hi @sam #x a@b.c https://e.org good😊day") == "hi goodday"


def test_scrub_removes_emoji_sequences_and_joiners(spark):
    assert one(spark, T.scrub, "ok 👨‍👩‍👧 yes ❤️!") == "ok yes !"


@pytest.mark.parametrize("text,expected", [
    ("Hi there. How are you?  Fine!\nOk", ["Hi there.", "How are you?", "Fine!", "Ok"]),
    ("3.5 apples. Done", ["3.5 apples.", "Done"]),
    ("Wait... what?! Yes", ["Wait...", "what?!", "Yes"]),
    ("　 \n ", []),
    ("नमस्ते। ठीक", ["नमस्ते।", "ठीक"]),
])
def test_sentences(spark, text, expected):
    assert one(spark, T.sentences, text) == expected


def test_sentences_null(spark):
    assert one(spark, T.sentences, None) is None


def test_tokens(spark):
    assert one(spark, T.tokens, "Hello, world! 42 times_x 😊") == \
        ["Hello", ",", "world", "!", "42", "times_x", "😊"]
    assert one(spark, T.letter_tokens, "Hello, world! 42 times_x") == ["Hello", "world", "times_x"]
    assert one(spark, T.tokens, "  \t ") == []


def test_tokens_keep_marks_inside_words(spark):
    assert one(spark, T.tokens, "नमस्ते दुनिया") == ["नमस्ते", "दुनिया"]


def test_emoji_list(spark):
    assert one(spark, T.emoji_list, "a😊b👍🏽 ©") == ["😊", "👍", "🏽", "©"]
    assert one(spark, T.emoji_list, "👨‍👩") == ["👨", "👩"]
    assert one(spark, T.emoji_list, "plain") == []


# Made-up messages for the test, not real users' words.
@pytest.mark.parametrize("text,phrase", [
    ("I read about SELF-HARM today", "self-harm"),
    ("suicide prevention week", "suicide"),
    ("feeling suicidal", None),
    ("I want to die and hurt myself", "want to die"),
    (None, None),
])
def test_crisis_first_phrase(spark, text, phrase):
    assert one(spark, T.crisis_first_phrase, text) == phrase


@pytest.mark.parametrize("email,valid", [
    ("a@b.c", True), ("a@b", False), ("a b@c.d", False), (None, False),
    ("a@b.c\n", True), ("a@b.c\r\n", False), ("a@@b.c", False), ("A@B.CO", True),
    (" a@b.c", False), ("a@b.c ", False),
])
def test_email_pattern(spark, email, valid):
    assert one(spark, T.email_is_valid, email) is valid


@pytest.mark.parametrize("text,expected", [
    ("  <b>hi</b> & <3 ", "hi &amp; &lt;3"),
    ("<!-- note -->kept", "kept"),
    ("&amp; &#39; &#x1F; ok", "&amp; &#39; &#x1F; ok"),
    ("<script>x()</script>y", "x()y"),
    ("", ""),
    (None, None),
])
def test_sanitize(spark, text, expected):
    assert one(spark, T.sanitize, text) == expected


def test_sanitize_truncates_code_points(spark):
    out = one(spark, T.sanitize, "😊" * 9000)
    assert len(out) == 8000


def test_reject_blank(spark):
    rows = [(1, "<p> </p>"), (2, "  "), (3, None), (4, " <!-- x --> "), (5, "ok")]
    df = spark.createDataFrame(rows, "post_id bigint, text string")
    got = {r["post_id"]: r["reason"] for r in X.reject_blank_text(df).collect()}
    assert got == {1: None, 2: "blank", 3: "null", 4: "blank", 5: None}


def test_keyword_sentiment(spark):
    df = spark.createDataFrame([(1, "unhappy"), (2, "good good bad"), (3, "badge"), (4, None)],
                               "post_id bigint, text string")
    got = {r["post_id"]: (r["score"], r["label"]) for r in X.keyword_sentiment(df).collect()}
    assert got == {1: (1, "😊 Positive"), 2: (0, "😐 Neutral"), 3: (-1, "😔 Negative"),
                   4: (0, "😐 Neutral")}


def test_polarity_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,)], "c double")
    assert [r[0] for r in df.select(X.polarity(F.col("c"))).collect()] == ["Positive", "Neutral", "Negative"]


def test_frequent_terms_exact_counts(spark):
    df = spark.createDataFrame([(1, "a a b"), (1, "a a b"), (2, "B c 1"), (3, None)],
                               "post_id bigint, text string")
    got = {r["term"]: r["approx_count"] for r in X.frequent_terms(df, 2).collect()}
    assert got == {"a": 2, "b": 2}
