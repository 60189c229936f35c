"""Text cleaning, tokenising and screening as JVM-side column expressions.

Java regular expressions differ from Python's in what ``\\s`` and ``\\w``
cover, so the classes below spell out Unicode white space (the characters
for which ``str.isspace`` holds) and word characters explicitly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (str.isspace), for trimming.
WS_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
# The same set as the inside of a Java regex character class.
WS_INNER = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
WS = f"[{WS_INNER}]"
NOT_WS = f"[^{WS_INNER}]"
# Line breaks, as str.splitlines knows them.
LINE_BREAKS_INNER = r"\n\x{0B}\x{0C}\r\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}"
LINE_BREAK = r"\r\n|[" + LINE_BREAKS_INNER + "]"

WORD_INNER = r"\p{L}\p{M}\p{N}_"
# A token: a run of letters, marks, digits and '_', or one other visible character.
TOKEN_PATTERN = f"[{WORD_INNER}]+|[^{WORD_INNER}{WS_INNER}]"
# A word: a run of letters, marks, digits and '_'.
WORD_PATTERN = f"[{WORD_INNER}]+"

MAX_TEXT_CHARS = 8000

# Markup: an HTML comment, or '<' followed by a letter, '/' or '!' up to the next '>'.
MARKUP_PATTERN = r"(?s)<!--.*?-->|<[A-Za-z/!][^>]*>"
# '&' that does not start a character reference.
BARE_AMP_PATTERN = r"&(?!#[0-9]+;|#[xX][0-9A-Fa-f]+;|[A-Za-z][A-Za-z0-9]*;)"

# Emoji code points: the pictograph and symbol blocks plus single symbols.
EMOJI_INNER = (r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2300}-\x{23FF}\x{2B00}-\x{2BFF}"
               r"\x{A9}\x{AE}\x{203C}\x{2049}\x{2122}\x{2139}\x{3030}\x{303D}"
               r"\x{3297}\x{3299}")
EMOJI = f"[{EMOJI_INNER}]"
# Zero-width joiner and the text/emoji variation selectors.
EMOJI_JOINERS = r"[\x{200D}\x{FE0E}\x{FE0F}]"

# Sentence terminators.
SENTENCE_END_INNER = r".!?\x{2026}\x{3002}\x{FF01}\x{FF1F}\x{0964}\x{06D4}"

# Crisis phrases screened in every message, in reporting order.
CRISIS_PHRASES = ["suicide", "kill myself", "end my life", "want to die", "self harm",
                  "self-harm", "hurt myself", "not worth living", "no reason to live"]

# Keyword lists of the quick sentiment check.
POSITIVE_KEYWORDS = ["happy", "good", "great", "grateful", "excited", "calm", "proud", "love"]
NEGATIVE_KEYWORDS = ["sad", "angry", "anxious", "stressed", "tired", "worried", "upset", "bad"]

# A well-formed email address: no '@' or white space around one '@' and a dot.
EMAIL_PATTERN = f"(?d)^[^@{WS_INNER}]+@[^@{WS_INNER}]+\\.[^@{WS_INNER}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _then(c: Column, step: Callable[[Column], Column]) -> Column:
    """``step`` of ``c``, which is computed once, however often ``step`` uses it."""
    return F.transform(F.array(c), step)[0]


def is_ascii(c: Column) -> Column:
    """True for a text of ASCII characters only; told from its length, without looking at each."""
    return F.length(c) == F.octet_length(c)


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Runs of white space become one space; the ends are stripped."""
    # A single space stays as it is, so most words need no replacement.
    return strip_ws(F.regexp_replace(_col(c), F.lit(f"{WS}{{2,}}|[{WS_INNER}&&[^ ]]"), F.lit(" ")))


def remove_markup(c: Column | str) -> Column:
    """Drop HTML comments and tags, keeping the text between them."""
    return F.regexp_replace(_col(c), F.lit(MARKUP_PATTERN), F.lit(""))


def escape_markup_leftovers(c: Column | str) -> Column:
    """Escape '&' that starts no character reference, and '<' and '>'."""
    s = F.regexp_replace(_col(c), F.lit(BARE_AMP_PATTERN), F.lit("&amp;"))
    s = F.regexp_replace(s, F.lit("<"), F.lit("&lt;"))
    return F.regexp_replace(s, F.lit(">"), F.lit("&gt;"))


def sanitize(c: Column | str, max_chars: int | None = MAX_TEXT_CHARS) -> Column:
    """Strip, remove markup, escape leftovers and keep the first ``max_chars``
    code points, or all with None.  There is no second strip."""
    s = escape_markup_leftovers(remove_markup(strip_ws(c)))
    return s if max_chars is None else F.substring(s, 1, max_chars)


def is_blank_after_markup(c: Column | str) -> Column:
    """True when the text is empty after stripping and removing markup;
    NULL for a NULL text."""
    return remove_markup(strip_ws(c)) == F.lit("")


def tokens(c: Column | str) -> Column:
    """All tokens, left to right."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def has_letter(t: Column) -> Column:
    """True when the string holds a letter."""
    return t.rlike(r"\p{L}")


def letter_tokens(c: Column | str) -> Column:
    """Tokens that contain at least one letter (punctuation, symbols, emoji
    and pure numbers are dropped)."""
    return F.filter(tokens(c), has_letter)


def words(c: Column | str) -> Column:
    """Word runs that contain a letter, case kept."""
    return F.filter(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0), has_letter)


def emoji_list(c: Column | str) -> Column:
    """Emoji code points in order of appearance, repeats kept."""
    text = _col(c)
    return F.when(is_ascii(text), F.array().cast("array<string>")).otherwise(F.regexp_extract_all(text, F.lit(EMOJI), 0))


def scrub(c: Column | str) -> Column:
    """Remove URLs, emails, mentions, hashtags and emoji; collapse white space."""
    def without(s: Column, needed: Callable[[Column], Column], pattern: str, replacement: str = " ") -> Column:
        # Finding a fixed string is many times faster than trying a pattern at each character.
        return _then(s, lambda t: F.when(needed(t), F.regexp_replace(t, F.lit(pattern), F.lit(replacement))).otherwise(t))

    s = without(_col(c), lambda t: t.contains("://") | t.contains("www."), f"https?://{NOT_WS}+|www\\.{NOT_WS}+")
    # Matches start at a token start, so the look-behind only saves rescans.
    s = without(s, lambda t: t.contains("@"), f"(?<!{NOT_WS}){NOT_WS}+@{NOT_WS}+")
    s = without(s, lambda t: t.contains("@") | t.contains("#"), r"[@#][\p{L}\p{N}_]+")
    s = without(s, lambda t: ~is_ascii(t), f"{EMOJI}{EMOJI_JOINERS}*", "")
    return collapse_ws(s)


def sentences(c: Column | str) -> Column:
    """Stripped, non-empty sentences.  A sentence ends after terminators that
    are followed by white space, and at every line break."""
    pattern = f"(?<=[{SENTENCE_END_INNER}]){WS}|{LINE_BREAK}"
    pieces = F.split(_col(c), pattern, -1)
    return F.filter(F.transform(pieces, strip_ws), lambda p: p != F.lit(""))


def crisis_first_phrase(c: Column | str) -> Column:
    """The earliest listed crisis phrase found in the lower-cased text, or NULL."""
    low = F.lower(_col(c))
    return F.coalesce(*[F.when(low.contains(p), F.lit(p)) for p in CRISIS_PHRASES])


def email_is_valid(c: Column | str) -> Column:
    """True for a well-formed address; NULL counts as malformed."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def keyword_score(c: Column | str) -> Column:
    """Positive minus negative keywords present as substrings of the lower-cased text."""
    low = F.lower(F.coalesce(_col(c), F.lit("")))
    pos = sum(low.contains(k).cast("int") for k in POSITIVE_KEYWORDS)
    neg = sum(low.contains(k).cast("int") for k in NEGATIVE_KEYWORDS)
    return pos - neg
