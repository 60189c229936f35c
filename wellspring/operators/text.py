"""Corpus text jobs over tables of texts.

Every step is a JVM-side column expression (regular expressions, array and
higher-order functions, literal maps compiled from the lexicon), so texts
never leave the JVM and no Python worker is involved.  Rows sharing a
``post_id`` are copies and count once; jobs with small results compute them
first, so that copies are dropped without exchanging the texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.lexicon import Lexicon, double_map, string_array, string_map


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id (copies are equal rows)."""
    return posts.dropDuplicates(["post_id"])


def _null_size(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr).cast("int"))


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------

def sanitize_corpus(posts: DataFrame, max_chars: int = T.MAX_TEXT_CHARS) -> DataFrame:
    """(post_id, sanitized_text, is_blank) for every distinct post."""
    p = distinct_posts(posts).withColumn("sanitized_text", T.sanitize("text", max_chars))
    return p.select("post_id", "sanitized_text",
                    (F.col("sanitized_text").isNull() | (F.col("sanitized_text") == ""))
                    .alias("is_blank"))


def blank_reason(text: Column) -> Column:
    """'null' for NULL, 'blank' when nothing is left after stripping and
    removing markup, else NULL."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(T.is_blank_after_markup(text), F.lit("blank")))


def reject_blank_text(posts: DataFrame) -> DataFrame:
    """(post_id, rejected, reason) for every distinct post; reason 'null' or 'blank'."""
    p = distinct_posts(posts.select("post_id", blank_reason(F.col("text")).alias("reason")))
    return p.select("post_id", F.col("reason").isNotNull().alias("rejected"), "reason")


def repair_pass_pattern(rules: dict[str, str]) -> str:
    """Alternation of the rule terms, longest first, then a run of characters
    that start no term, then any single character."""
    terms = sorted(rules, key=lambda t: (-len(t), t))
    firsts = sorted({t[0] for t in terms})
    first_class = "".join(re.escape(c) if c not in "\\]^-" else "\\" + c for c in firsts)
    quoted = ["\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E" for t in terms]
    return "(?s)" + "|".join(quoted + [f"[^{first_class}]+", "."])


def _until_done(state: Column, step: Callable[[Column, Column], Column], levels: int = 4) -> Column:
    """Repeat ``step`` until ``state.done``, up to 1,000 times to the power of ``levels``.

    Every level runs the one below it up to 1,000 times and passes a settled
    state on, so no array is longer than that, however many steps it takes."""
    def repeat(acc: Column, level: int) -> Column:
        inner = step if level == 1 else lambda s, _i: F.when(s["done"], s).otherwise(repeat(s, level - 1))
        return F.aggregate(F.sequence(F.lit(1), F.lit(1000)), acc, inner)
    return repeat(state, levels)


def with_repair(df: DataFrame, text_col: str, rules: dict[str, str],
                max_passes: int | None = None, out: str = "normalized_text",
                passes_col: str = "passes") -> DataFrame:
    """Add ``out`` (repaired text) and ``passes_col``: repeated left-to-right
    passes replace the longest matching rule term at each position until a
    pass changes nothing.  Texts without any term skip the passes."""
    text = F.col(text_col)
    if not rules:
        return (df.withColumn(out, text)
                .withColumn(passes_col, F.when(text.isNotNull(), F.lit(0))))
    pattern = repair_pass_pattern(rules)
    repl = string_map(rules)
    # Most texts settle within one pass per rule plus one; the rest go on until they do.
    bound = max_passes or (len(rules) + 1)

    def one_pass(s: Column) -> Column:
        pieces = F.regexp_extract_all(s, F.lit(pattern), 0)
        return F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(repl, p), p)), "")

    def step(acc: Column, _i: Column) -> Column:
        # transform over a one-element array binds the pass result once.
        nxt = F.transform(F.array(one_pass(acc["t"])), lambda nt: F.struct(
            nt.alias("t"),
            (acc["n"] + F.when(nt != acc["t"], 1).otherwise(0)).alias("n"),
            (nt == acc["t"]).alias("done")))[0]
        return F.when(acc["done"], acc).otherwise(nxt)

    start = F.struct(text.alias("t"), F.lit(0).alias("n"), F.lit(False).alias("done"))
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(bound)), start, step)
    untouched = F.struct(text.alias("t"), F.lit(0).alias("n"), F.lit(True).alias("done"))
    tmp = f"_{out}_repair"
    df = df.withColumn(tmp, F.when(F.exists(string_array(rules), text.contains), folded).otherwise(untouched))
    if not max_passes:
        df = df.withColumn(tmp, F.when(F.col(f"{tmp}.done"), F.col(tmp)).otherwise(_until_done(F.col(tmp), step)))
    return (df.withColumn(out, F.col(f"{tmp}.t"))
            .withColumn(passes_col, F.when(text.isNotNull(), F.col(f"{tmp}.n")))
            .drop(tmp))


def repair_corpus(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """(post_id, normalized_text, passes) for every distinct post."""
    p = with_repair(distinct_posts(posts), "text", lex.repair)
    return p.select("post_id", "normalized_text", F.col("passes").cast("int").alias("passes"))


def extract_emoji(posts: DataFrame) -> DataFrame:
    """(post_id, emoji_list, n_emoji) for every distinct post; NULL text gives NULLs."""
    p = distinct_posts(posts.select("post_id", T.emoji_list("text").alias("emoji_list")))
    return p.select("post_id", "emoji_list", _null_size(F.col("emoji_list")).alias("n_emoji"))


def scrub_corpus(posts: DataFrame) -> DataFrame:
    """(post_id, cleaned_text) for every distinct post."""
    return distinct_posts(posts).select("post_id", T.scrub("text").alias("cleaned_text"))


def split_sentences(posts: DataFrame) -> DataFrame:
    """(post_id, sentences, n_sentences) for every distinct post."""
    p = distinct_posts(posts).withColumn("sentences", T.sentences("text"))
    return p.select("post_id", "sentences", _null_size(F.col("sentences")).alias("n_sentences"))


def tokenize_corpus(posts: DataFrame) -> DataFrame:
    """(post_id, original_tokens, filtered_tokens) for every distinct post."""
    p = distinct_posts(posts).withColumn("original_tokens", T.tokens("text"))
    return p.select("post_id", "original_tokens",
                    F.filter("original_tokens", T.has_letter).alias("filtered_tokens"))


# --------------------------------------------------------------------------
# Lexicon-driven word work
# --------------------------------------------------------------------------

def drop_stopwords(toks: Column, lang: Column, lex: Lexicon,
                   protect: set[str] | None = None) -> Column:
    """Tokens whose lower-case form is not a stop word of ``lang``."""
    def without(stops: set[str]) -> Column:
        return F.filter(toks, lambda t: ~F.lower(t).isin(sorted(stops)))

    kept = toks
    for code, stops in lex.stopwords.items():
        # The language is looked at once per text, and its words are a hash set.
        if code is not None:
            kept = F.when(lang == code, without(stops - (protect or set()))).otherwise(kept)
    return kept


def remove_stopwords(samples: DataFrame, lex: Lexicon) -> DataFrame:
    """Drop each text's own-language stop words, keeping case and order."""
    s = samples.withColumn("toks", T.letter_tokens("text"))
    s = s.withColumn("kept", drop_stopwords(F.col("toks"), F.col("lang"), lex))
    return s.select("sample_id", "lang", F.array_join("kept", " ").alias("final_text"),
                    (F.size("toks") - F.size("kept")).cast("int").alias("n_dropped"))


def gloss_map(lex: Lexicon) -> Column:
    """lang -> (word -> English) glossary as a literal map."""
    langs = sorted(lex.gloss)
    if not langs:
        return F.create_map().cast("map<string,map<string,string>>")
    return F.create_map(*[x for lang in langs for x in (F.lit(lang), string_map(lex.gloss[lang]))])


def with_translation(df: DataFrame, toks_col: str, lang_col: str, lex: Lexicon,
                     out: str = "translated_text", status_col: str = "status") -> DataFrame:
    """Add the glossary translation of a token array and its status:
    'source_english', 'translated' (a word was replaced) or 'passthrough'."""
    gl = F.coalesce(F.try_element_at(gloss_map(lex), F.col(lang_col)),
                    F.create_map().cast("map<string,string>"))
    tmp = f"_{out}_mapped"
    lang = F.col(lang_col)
    # NULL where nothing can be translated.
    df = df.withColumn(tmp, F.when((lang != "en") & lang.isin(sorted(lex.gloss)), F.transform(toks_col, lambda t: F.struct(
        F.coalesce(F.try_element_at(gl, F.lower(t)), t).alias("w"),
        F.map_contains_key(gl, F.lower(t)).alias("hit")))))
    status = (F.when(lang == "en", F.lit("source_english"))
              .when(F.exists(tmp, lambda m: m["hit"]), F.lit("translated"))
              .otherwise(F.lit("passthrough")))
    text = F.when(F.col(tmp).isNull(), F.array_join(toks_col, " ")).otherwise(
        F.array_join(F.transform(tmp, lambda m: m["w"]), " "))
    return df.withColumn(out, text).withColumn(status_col, status).drop(tmp)


def translate_corpus(samples: DataFrame, lex: Lexicon) -> DataFrame:
    """(sample_id, translated_text, status) for every language sample."""
    s = with_translation(samples.withColumn("_toks", T.letter_tokens("text")), "_toks", "lang", lex)
    return s.select("sample_id", "translated_text", "status")


def lemmatize_tokens(toks: Column, lex: Lexicon) -> Column:
    """Tokens replaced by their English lemma where known, joined with spaces."""
    lm = string_map(lex.lemma)
    return F.array_join(F.transform(toks, lambda t: F.coalesce(F.try_element_at(lm, F.lower(t)), t)), " ")


def lemmatize_corpus(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """(post_id, lemmatized_text) for every distinct post; every token is kept."""
    p = distinct_posts(posts)
    return p.select("post_id", lemmatize_tokens(T.tokens("text"), lex).alias("lemmatized_text"))


# --------------------------------------------------------------------------
# Sentiment
# --------------------------------------------------------------------------

# Lexicon sentiment after Hutto & Gilbert (ICWSM 2014): negation scales a
# valence by -0.74, a booster adds its weight, shouting adds 0.733, and the
# sum s is normalised as s / sqrt(s^2 + 15).
NEGATION_SCALAR = -0.74
CAPS_BOOST = 0.733
NORMALIZATION_ALPHA = 15.0
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05
SENTIMENT_LABELS = {"Positive": "Positive 😊", "Negative": "Negative 😔", "Neutral": "Neutral 😐"}


def _is_upper(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def with_sentiment(df: DataFrame, words_col: str, lex: Lexicon,
                   out: str = "sentiment_scores") -> DataFrame:
    """Add struct(neg, neu, pos, compound) scored from a word array (case kept).

    Built in stages so that each array is computed once: lower-cased words,
    per-word valence parts, adjusted valences, one summing pass, the result."""
    val = double_map(lex.valence)
    boost = double_map(lex.boosters)
    negs = string_array(lex.negators)
    low, shout, parts, vs, sums = (f"_{out}_{x}" for x in ("low", "shout", "parts", "vs", "sums"))
    words = F.coalesce(F.col(words_col), F.array().cast("array<string>"))
    df = (df.withColumn(low, F.transform(words, F.lower))
          .withColumn(shout, F.exists(words, lambda t: ~_is_upper(t))))

    def at(i: Column) -> Column:
        return F.when(i >= 0, F.element_at(F.col(low), i + 1))

    def part(t: Column, i: Column) -> Column:
        negated = F.coalesce(F.array_contains(negs, at(i - 1)), F.lit(False)) | \
            F.coalesce(F.array_contains(negs, at(i - 2)), F.lit(False)) | \
            F.coalesce(F.array_contains(negs, at(i - 3)), F.lit(False))
        return F.struct(F.try_element_at(val, F.lower(t)).alias("v"), negated.alias("negated"),
                        F.coalesce(F.try_element_at(boost, at(i - 1)), F.lit(0.0)).alias("b"),
                        (_is_upper(t) & F.col(shout)).alias("caps"))

    def adjust(p: Column) -> Column:
        v = F.when(p["negated"], p["v"] * F.lit(NEGATION_SCALAR)).otherwise(p["v"])
        return F.transform(F.array(v), lambda x: F.transform(
            F.array(x + p["b"] * F.signum(x)),
            lambda y: F.when(p["caps"], y + F.lit(CAPS_BOOST) * F.signum(y)).otherwise(y))[0])[0]

    # Only words with a valence score; the rules read their neighbours by index.
    positions = F.filter(F.sequence(F.lit(0), F.greatest(F.size(low) - 1, F.lit(0))),
                         lambda i: (i < F.size(low)) & F.element_at(F.col(low), i + 1).isin(sorted(lex.valence)))
    df = df.withColumn(parts, F.transform(positions, lambda i: part(F.element_at(words, i + 1), i)))
    df = df.withColumn(vs, F.transform(F.col(parts), adjust))
    zero = F.lit(0.0)
    df = df.withColumn(sums, F.aggregate(
        vs, F.struct(zero.alias("s"), zero.alias("pos"), zero.alias("neg")),
        lambda acc, v: F.struct((acc["s"] + v).alias("s"),
                                (acc["pos"] + F.greatest(v, zero)).alias("pos"),
                                (acc["neg"] - F.least(v, zero)).alias("neg"))))
    s_, pos, neg = F.col(f"{sums}.s"), F.col(f"{sums}.pos"), F.col(f"{sums}.neg")
    neu = (F.size(words) - F.size(vs)).cast("double")
    total = pos + neg + neu

    def share(x: Column) -> Column:
        return F.when(total > 0, x / total).otherwise(zero)

    compound = s_ / F.sqrt(s_ * s_ + F.lit(NORMALIZATION_ALPHA))
    df = df.withColumn(out, F.struct(share(neg).alias("neg"), share(neu).alias("neu"),
                                     share(pos).alias("pos"),
                                     F.coalesce(compound, zero).alias("compound")))
    return df.drop(low, shout, parts, vs, sums)


def polarity(compound: Column) -> Column:
    """Positive at >= 0.05, Negative at <= -0.05, else Neutral."""
    return (F.when(compound >= POSITIVE_AT, F.lit("Positive"))
            .when(compound <= NEGATIVE_AT, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def polarity_label(pol: Column) -> Column:
    """The display label of a polarity."""
    m = F.create_map(*[F.lit(x) for k, v in SENTIMENT_LABELS.items() for x in (k, v)])
    return F.try_element_at(m, pol)


def score_sentiment(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """(post_id, compound, polarity, final_sentiment) for every distinct post."""
    p = with_sentiment(posts.select("post_id", T.words("text").alias("_words")), "_words", lex, "sc")
    p = distinct_posts(p.select("post_id", "sc.compound")).withColumn("polarity", polarity(F.col("compound")))
    return p.select("post_id", "compound", "polarity",
                    polarity_label(F.col("polarity")).alias("final_sentiment"))


KEYWORD_LABELS = ("😊 Positive", "😔 Negative", "😐 Neutral")


def keyword_sentiment(posts: DataFrame) -> DataFrame:
    """(post_id, score, label): positive minus negative keywords present."""
    p = distinct_posts(posts.select("post_id", T.keyword_score("text").cast("int").alias("score")))
    label = (F.when(F.col("score") > 0, F.lit(KEYWORD_LABELS[0]))
             .when(F.col("score") < 0, F.lit(KEYWORD_LABELS[1])).otherwise(F.lit(KEYWORD_LABELS[2])))
    return p.select("post_id", "score", label.alias("label"))


def flag_crisis_text(posts: DataFrame) -> DataFrame:
    """(post_id, flagged, first_phrase) for every distinct post."""
    p = distinct_posts(posts.select("post_id", T.crisis_first_phrase("text").alias("first_phrase")))
    return p.select("post_id", F.col("first_phrase").isNotNull().alias("flagged"), "first_phrase")


def frequent_terms(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased words with their counts.

    Counting is an exact, map-side combined aggregate (hot words collapse
    before the shuffle); the top-k is a bounded take-ordered."""
    p = distinct_posts(posts.select("post_id", "text"))
    w = p.select(F.explode(F.transform(T.words("text"), F.lower)).alias("term"))
    counts = w.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("term")).limit(k)


# --------------------------------------------------------------------------
# Reference statements (DuckDB, over the raw tables) used by the tests
# --------------------------------------------------------------------------

_POSTS = "(SELECT * FROM journal_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1)"
_KW_POS = " + ".join(f"CAST(contains(lower(coalesce(text, '')), '{k}') AS INTEGER)"
                     for k in T.POSITIVE_KEYWORDS)
_KW_NEG = " + ".join(f"CAST(contains(lower(coalesce(text, '')), '{k}') AS INTEGER)"
                     for k in T.NEGATIVE_KEYWORDS)

KEYWORD_SENTIMENT_SQL = f"""
SELECT post_id, CAST(score AS INTEGER) AS score,
       CASE WHEN score > 0 THEN '{KEYWORD_LABELS[0]}' WHEN score < 0 THEN '{KEYWORD_LABELS[1]}'
            ELSE '{KEYWORD_LABELS[2]}' END AS label
FROM (SELECT post_id, ({_KW_POS}) - ({_KW_NEG}) AS score FROM {_POSTS})
"""

_FIRST_PHRASE = "coalesce(" + ", ".join(
    f"CASE WHEN contains(lower(text), '{p}') THEN '{p}' END" for p in T.CRISIS_PHRASES) + ")"

FLAG_CRISIS_TEXT_SQL = f"""
SELECT post_id, coalesce({_FIRST_PHRASE} IS NOT NULL, false) AS flagged, {_FIRST_PHRASE} AS first_phrase
FROM {_POSTS}
"""
