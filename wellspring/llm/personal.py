"""Personal data by base patterns and by contexts learned from what they find.

Email addresses, IP addresses, card and phone numbers have forms of their own.
What they find are seeds: the two words before a seed are a pattern, and a
pattern that nearly always introduces one kind of identifier also introduces
those whose form is unusual.  Patterns and the identifiers they introduce make
a graph; each round scores the patterns by the identifiers known so far and
adds what the confident ones introduce, until a round adds none.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm.tables import load, settle

#: Each form once, from where a run of its characters begins, so that long runs cost one look.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character without which a form can't occur.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

#: Words with a digit or an at sign: what a learned pattern may introduce.
IDENTIFIER = r"(?<!\S)\S*[0-9@]\S*"
SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"

#: The last two words of the text before an identifier, each word looked at from its start only.
PATTERN = r"(?<!\S)(\S++\s++\S++)\s++$"

#: Matches whose places are worked out together.
BLOCK = 64

LEAST_SEEDS, LEAST_SHARE = 5, 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: str, context: bool = False) -> Column:
    """All matches, leftmost first, with their places in code points and, with ``context``, the two words before them.

    The pieces between matches tell the places: every match starts where the
    pieces and matches before it end.  Lengths are summed up in blocks of
    matches first, so that no long array is built one match at a time.
    """
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))

    def step(state: Column, one: Column) -> Column:
        begin = state["at"] + F.length(one["gap"])
        end = begin + F.length(one["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), one["value"].alias("value"),
                        (F.regexp_extract(one["gap"], PATTERN, 1) if context else F.lit("")).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_blocks(whole: Column) -> Column:
        last = F.greatest(F.floor((F.size(whole) - 1) / BLOCK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(whole, n * BLOCK + 1, BLOCK))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda n, one: n + F.length(one["gap"]) + F.length(one["value"])))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), starts.alias("at")), lambda one: F.aggregate(
            F.coalesce(one["block"], F.slice(blocks[0], 1, 0)),
            F.struct(one["at"].alias("at"), F.array().cast(SPAN).alias("spans")), step, lambda state: state["spans"])))

    whole = F.filter(found, lambda one: one["value"].isNotNull())
    return _with(_with(whole, in_blocks), placed)


def base_spans(text: Column) -> Column:
    """Spans of all base forms that pass their checks, by kind and then place."""
    none, parts = F.array().cast(SPAN), []
    for kind, form in FORMS.items():
        found = F.filter(matches(text, form, kind), partial(_valid, kind))
        parts.append(F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(none) if kind in NEEDS else found)
    return F.concat(*parts)


def identifiers(texts: DataFrame) -> DataFrame:
    """``row_id, start, value, before, seed``: identifier-like words and the kind of base span that begins in them.

    Words that a base span from further left reaches into are left out.  Words
    and spans of a text are read in one pass, in the order of their places.
    """
    span = [F.col(f"one.{name}").alias(name) for name in ("start", "end", "value", "before", "kind")]
    words = texts.select("row_id", F.lit(0).alias("rank"), F.explode("words").alias("one")).select("row_id", "rank", *span)
    base = texts.select("row_id", F.posexplode("base").alias("rank", "one")).select("row_id", (F.col("rank") + 1).alias("rank"), *span)
    so_far = Window.partitionBy("row_id").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    is_word = F.col("rank") == 0
    read = words.unionByName(base).select(
        "*", F.last(F.when(is_word, F.struct("start", "end")), ignorenulls=True).over(so_far).alias("word"),
        F.coalesce(F.max(F.when(~is_word, F.col("end"))).over(so_far) > F.col("start"), F.lit(False)).alias("inside"))
    return (read.where("word IS NOT NULL").groupBy("row_id", F.col("word.start").alias("start"))
            .agg(F.max(F.when(is_word, F.struct("value", "before", "inside"))).alias("own"),
                 F.min(F.when(~is_word & (F.col("start") < F.col("word.end")), F.struct("rank", "kind"))).alias("first"))
            .where("NOT own.inside").select("row_id", "start", "own.value", "own.before", F.col("first.kind").alias("seed")))


def learned_spans(texts: DataFrame) -> DataFrame:
    """``row_id, more``: identifiers that only learned patterns find.

    ``texts`` has ``row_id``, ``base`` and ``words``, the identifier-like words.
    """
    value = F.regexp_replace("value", r"[^\p{L}\p{N}]+$", "")
    seen = settle(identifiers(texts).select("row_id", "start", value.alias("value"), "seed", F.lower("before").alias("pattern"))
                  .where("pattern != ''"), "identifiers")
    graph = seen.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    known = graph.where("seed IS NOT NULL").groupBy("value").agg(F.max("seed").alias("kind"))
    while True:
        kinds = graph.join(known, "value", "left").groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        best = (kinds.groupBy("pattern").agg(F.sum("n").alias("every"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
                .where((F.col("top.n") >= LEAST_SEEDS) & (F.col("top.n") >= LEAST_SHARE * F.col("every"))))
        trusted = settle(best.select("pattern", F.col("top.kind").alias("kind")), "patterns")
        if trusted.isEmpty():
            break
        found = settle(graph.where("seed IS NULL").join(trusted, "pattern").join(known, "value", "left_anti")
                       .groupBy("value").agg(F.max("kind").alias("kind")), "found")
        if found.isEmpty():
            break
        known = settle(known.unionByName(found), "known")
    span = F.struct("kind", "start", (F.col("start") + F.length("value")).alias("end"))
    return (seen.where("seed IS NULL AND value != ''").join(trusted, "pattern")
            .groupBy("row_id").agg(F.collect_list(span).alias("more")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, more``: personal data in each text, one row per document row.

    Both are arrays of ``kind, start, end``, in code points, end excluded:
    ``base`` by form, ``more`` by learned patterns.  Null and empty texts have
    none, and so have texts in tables too small to learn from in ``more``.
    Repeated rows and null ids are taken as they come; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = settle(docs.select(F.col("doc_id").cast("long"), base_spans(text).alias("base"),
                               F.when(text.rlike("[0-9@]"), matches(text, IDENTIFIER, "word", context=True))
                               .otherwise(F.array().cast(SPAN)).alias("words"))
                   .withColumn("row_id", F.monotonically_increasing_id()), "personal")
    more = learned_spans(texts)
    plain = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (texts.select("row_id", "doc_id", plain.alias("base")).join(more, "row_id", "left")
            .select("doc_id", "base", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("more")))


def _of(kind: str, spans: Column | str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and then start."""
    parts = F.concat(*(F.array_sort(_of(kind, spans)) for kind in FORMS))
    return F.array_join(F.transform(parts,
                                    lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts and places."""
    found = find_personal_data(load(spark, base_dir, "documents"))
    counts = [F.size(_of(kind, "base")).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.concat("base", "more")).alias("spans"))
