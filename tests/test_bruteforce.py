"""Queries without reference SQL against plain-Python versions of their
definitions, run over the real small and odd tables."""

from __future__ import annotations

import csv
import io
import math
import re as std_re

import pytest
import regex as re

from wellspring.functions import text as T
from wellspring.plans import checkins, files, moods, text
from wellspring.sources.tables import read_table

WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
WORD = r"[\p{L}\p{M}\p{N}_]"
TOKEN = re.compile(rf"{WORD}+|[^\p{{L}}\p{{M}}\p{{N}}_\s]")
EMOJI = re.compile("[\U0001F000-\U0001FAFF☀-➿⌀-⏿⬀-⯿"
                   "©®‼⁉™ℹ〰〽㊗㊙]")


def posts(spark, base):
    rows = read_table(spark, base, "journal_posts").select("post_id", "text").collect()
    return {r["post_id"]: r["text"] for r in rows}


def py_tokens(s):
    return TOKEN.findall(s)


def py_scrub(s):
    s = re.sub(r"https?://\S+|www\.\S+", " ", s)
    s = re.sub(r"\S+@\S+", " ", s)
    s = re.sub(r"@[\p{L}\p{N}_]+|#[\p{L}\p{N}_]+", " ", s)
    s = re.sub(EMOJI.pattern + "[‍︎️]*", "", s)
    return re.sub(r"\s+", " ", s).strip(WS)


def py_sentences(s):
    pieces = re.split(r"(?<=[.!?…。！？।۔])\s|\r\n|[\n\x0b\x0c\r\x1c\x1d\x1e\x85  ]", s)
    return [p.strip(WS) for p in pieces if p.strip(WS)]


def py_markup(s):
    return std_re.sub(r"<!--.*?-->|<[A-Za-z/!][^>]*>", "", s, flags=std_re.S)


def py_sanitize(s):
    s = py_markup(s.strip(WS))
    s = std_re.sub(r"&(?!#[0-9]+;|#[xX][0-9A-Fa-f]+;|[A-Za-z][A-Za-z0-9]*;)", "&amp;", s)
    s = s.replace("<", "&lt;").replace(">", "&gt;")
    return s[:8000]


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_text_jobs_match_python(spark, base):
    src = posts(spark, base)
    tok = {r["post_id"]: (r["original_tokens"], r["filtered_tokens"]) for r in text.tokenize_corpus(spark, base).collect()}
    scr = {r["post_id"]: r["cleaned_text"] for r in text.scrub_corpus(spark, base).collect()}
    sen = {r["post_id"]: r["sentences"] for r in text.split_sentences(spark, base).collect()}
    emo = {r["post_id"]: r["emoji_list"] for r in text.extract_emoji(spark, base).collect()}
    san = {r["post_id"]: r["sanitized_text"] for r in text.sanitize_corpus(spark, base).collect()}
    assert set(tok) == set(src)
    for pid, s in src.items():
        if s is None:
            assert tok[pid] == (None, None) and scr[pid] is None and sen[pid] is None and san[pid] is None
            continue
        toks = py_tokens(s)
        assert tok[pid] == (toks, [t for t in toks if re.search(r"\p{L}", t)]), pid
        assert scr[pid] == py_scrub(s), pid
        assert sen[pid] == py_sentences(s), pid
        assert emo[pid] == EMOJI.findall(s), pid
        assert san[pid] == py_sanitize(s), pid


def test_crisis_and_blank_screens_match_python(spark, base):
    phrases = T.CRISIS_PHRASES
    src = posts(spark, base)
    flags = {r["post_id"]: r["first_phrase"] for r in text.flag_crisis_text(spark, base).collect()}
    for pid, s in src.items():
        want = None if s is None else next((p for p in phrases if p in s.lower()), None)
        assert flags[pid] == want
    chats = read_table(spark, base, "chat_messages").collect()
    seen, want = set(), {}
    for r in chats:
        key = (r["conv_id"], r["turn"])
        if r["role"] != "user" or key in seen:
            continue
        seen.add(key)
        t = r["text"]
        if t is None or py_markup(t.strip(WS)) == "":
            want[key] = "blank"
        elif any(p in t.lower() for p in phrases):
            want[key] = "crisis"
        else:
            want[key] = "model"
    got = {(r["conv_id"], r["turn"]): r["status"] for r in text.triage_chats(spark, base).collect()}
    assert got == want


def test_chat_context_matches_python(spark, base):
    rows = {}
    for r in read_table(spark, base, "chat_messages").collect():
        rows[(r["conv_id"], r["turn"])] = r
    want = {}
    for (c, t), r in rows.items():
        if r["role"] != "user" or r["text"] is None or py_markup(r["text"].strip(WS)) == "":
            continue
        hist = [(rows[k]["role"], rows[k]["text"]) for k in sorted(rows)
                if k[0] == c and k[1] < t and rows[k]["role"] in ("user", "assistant")
                and rows[k]["text"] not in (None, "")]
        want[(c, t)] = (r["text"].strip(WS), hist)
    got = {(r["conv_id"], r["turn"]): (r["message"], [(h["role"], h["content"]) for h in r["history"]])
           for r in text.build_chat_context(spark, base).collect()}
    assert got == want


def lexicon(spark, base):
    return read_table(spark, base, "lexicon").collect()


def test_word_jobs_match_python(spark, base):
    lex = lexicon(spark, base)
    stops, gloss, lemma, emotion = {}, {}, {}, {}
    for r in lex:
        if r["term"] is None:
            continue
        if r["kind"] == "stopword":
            stops.setdefault(r["lang"], set()).add(r["term"].lower())
        elif r["kind"] == "gloss" and r["target"] is not None:
            gloss.setdefault(r["lang"], {}).setdefault(r["term"].lower(), r["target"])
        elif r["kind"] == "lemma" and r["target"] is not None and r["lang"] in (None, "en"):
            lemma.setdefault(r["term"].lower(), r["target"])
        elif r["kind"] == "emotion" and r["target"] is not None and r["weight"] is not None:
            emotion.setdefault(r["term"].lower(), (r["target"], r["weight"]))
    samples = read_table(spark, base, "language_samples").collect()
    sw = {r["sample_id"]: (r["final_text"], r["n_dropped"]) for r in text.remove_stopwords(spark, base).collect()}
    tr = {r["sample_id"]: (r["translated_text"], r["status"]) for r in text.translate_corpus(spark, base).collect()}
    for r in samples:
        toks = [t for t in py_tokens(r["text"]) if re.search(r"\p{L}", t)]
        kept = [t for t in toks if t.lower() not in stops.get(r["lang"], set())]
        assert sw[r["sample_id"]] == (" ".join(kept), len(toks) - len(kept))
        g = gloss.get(r["lang"], {})
        if r["lang"] == "en":
            want = (" ".join(toks), "source_english")
        else:
            out = [g.get(t.lower(), t) for t in toks]
            want = (" ".join(out), "translated" if any(t.lower() in g for t in toks) else "passthrough")
        assert tr[r["sample_id"]] == want
    src = posts(spark, base)
    lem = {r["post_id"]: r["lemmatized_text"] for r in text.lemmatize_corpus(spark, base).collect()}
    scores = {}
    for r in text.score_emotions(spark, base).collect():
        scores.setdefault(r["text_id"], {})[r["label"]] = r["score"]
    for pid, s in src.items():
        if s is None:
            assert lem[pid] is None
        else:
            assert lem[pid] == " ".join(lemma.get(t.lower(), t) for t in py_tokens(s))
        want = {}
        for w in re.findall(rf"{WORD}+", s or ""):
            if re.search(r"\p{L}", w) and w.lower() in emotion:
                lab, wt = emotion[w.lower()]
                want[lab] = want.get(lab, 0.0) + wt
        want = {k: v for k, v in want.items() if v > 0} or {"neutral": 1.0}
        assert scores[pid].keys() == want.keys()
        assert all(math.isclose(scores[pid][k], want[k], abs_tol=1e-9) for k in want)


def test_sentiment_matches_python(spark, base):
    val, neg, boost = {}, set(), {}
    for r in lexicon(spark, base):
        if r["term"] is None:
            continue
        if r["kind"] == "valence" and r["weight"] is not None:
            val.setdefault(r["term"].lower(), r["weight"])
        elif r["kind"] == "negator":
            neg.add(r["term"].lower())
        elif r["kind"] == "booster" and r["weight"] is not None:
            boost.setdefault(r["term"].lower(), r["weight"])

    def upper(t):
        return t == t.upper() and t != t.lower()

    got = {r["post_id"]: r["compound"] for r in text.score_sentiment(spark, base).collect()}
    for pid, s in posts(spark, base).items():
        words = [w for w in re.findall(rf"{WORD}+", s or "") if re.search(r"\p{L}", w)]
        low = [w.lower() for w in words]
        shout = any(not upper(w) for w in words)
        total = 0.0
        for i, w in enumerate(low):
            if w not in val:
                continue
            v = val[w]
            if any(j >= 0 and low[j] in neg for j in (i - 1, i - 2, i - 3)):
                v *= -0.74
            if i >= 1 and low[i - 1] in boost:
                v += boost[low[i - 1]] * (1 if v > 0 else -1 if v < 0 else 0)
            if upper(words[i]) and shout:
                v += 0.733 * (1 if v > 0 else -1 if v < 0 else 0)
            total += v
        want = total / math.sqrt(total * total + 15)
        assert math.isclose(got[pid], want, abs_tol=1e-9), pid


def py_csv(content: bytes):
    return list(csv.reader(io.StringIO(content.decode("utf-8"), newline="")))


def test_upload_jobs_match_python(spark, base):
    ups = read_table(spark, base, "uploads").collect()
    val = {r["file_id"]: (r["ext"], r["reason"]) for r in files.validate_files(spark, base).collect()}
    txt = {r["file_id"]: (r["row_count"], r["preview_lines"]) for r in files.profile_txt(spark, base).collect()}
    csvp = {r["file_id"]: (r["row_count"], r["columns"], r["preview_rows"]) for r in files.profile_csv(spark, base).collect()}
    for u in ups:
        name, content = u["filename"], bytes(u["content"])
        ext = name.rsplit(".", 1)[1].lower() if "." in name else ""
        try:
            content.decode("utf-8")
            utf8 = True
        except UnicodeDecodeError:
            utf8 = False
        reason = ("bad_extension" if ext not in ("csv", "txt") else
                  "too_large" if len(content) > 5 * 1024 * 1024 else None if utf8 else "not_utf8")
        assert val[u["file_id"]] == (ext, reason), name
        if reason is None and ext == "txt":
            lines = content.decode("utf-8").splitlines()
            assert txt[u["file_id"]] == (len(lines), lines[:20]), name
        if reason is None and ext == "csv":
            recs = py_csv(content)
            want = (0, None, None) if not recs else (len(recs) - 1, recs[0], recs[1:21])
            assert csvp[u["file_id"]] == want, name


def test_checkin_scoring_bands(spark, tmp_path):
    from wellspring.operators.checkins import SCORED_QUESTIONS, score_checkins
    import datetime as dt
    first = {k: o[0] for k, o, _ in SCORED_QUESTIONS}
    middle = {k: o[2] for k, o, _ in SCORED_QUESTIONS}
    last = {k: o[4] for k, o, _ in SCORED_QUESTIONS}
    bad = dict(middle, q3_stress="N/A")
    rows = [(i, 1, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), a)
            for i, a in enumerate([first, middle, last, bad, {}], start=1)]
    df = spark.createDataFrame(rows, "response_id bigint, user_id bigint, submitted_at timestamp, "
                                     "answers map<string,string>")
    got = {r["response_id"]: (r["total_score"], r["category"], r["error"]) for r in score_checkins(df).collect()}
    assert got == {1: (14, "Needs Attention", None), 2: (18, "Doing Well", None),
                   3: (22, "Doing Well", None), 4: (None, None, "q3_stress"),
                   5: (None, None, "q2_overall_mood")}


def test_history_export_round_trip(spark, base):
    exported = moods.export_mood_history(spark, base)
    hist = moods.mood_history(spark, base)
    key = ["user_id", "rn"]
    a = {tuple(r[k] for k in key): (r["sentiment"], r["journal_text"], r["created_at"], r["compound_score"])
         for r in exported.collect()}
    b = {tuple(r[k] for k in key): (r["sentiment"], r["journal_text"], r["created_at"], r["compound_score"])
         for r in hist.collect()}
    assert a == b


def test_approximations_within_bounds(spark, base):
    entries = read_table(spark, base, "mood_entries").collect()
    per_day = {}
    for r in entries:
        per_day.setdefault(r["mood_date"], set()).add(r["user_id"])
    got = {r["mood_date"]: r["active_users"] for r in moods.approx_daily_active_users(spark, base).collect()}
    assert got.keys() == per_day.keys()
    for d, users in per_day.items():
        assert abs(got[d] - len(users)) <= 0.05 * len(users)
    scores = {}
    for r in {r["id"]: r for r in entries}.values():
        if r["compound_score"] is not None:
            scores.setdefault(r["mood_date"].replace(day=1), []).append(r["compound_score"])
    for r in moods.approx_compound_quantiles(spark, base).collect():
        vals = sorted(scores[r["month"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_frequent_terms_are_exact(spark, base):
    counts = {}
    for s in posts(spark, base).values():
        for w in re.findall(rf"{WORD}+", s or ""):
            if re.search(r"\p{L}", w):
                counts[w.lower()] = counts.get(w.lower(), 0) + 1
    got = {r["term"]: r["approx_count"] for r in text.frequent_terms(spark, base).collect()}
    assert all(counts[t] == c for t, c in got.items())
    cut = sorted(counts.values(), reverse=True)[:100][-1]
    assert len(got) == min(100, len(counts)) and min(got.values()) >= cut


def test_language_tagger_quality(spark, small_dir):
    samples = {r["sample_id"]: r["lang"] for r in read_table(spark, small_dir, "language_samples").collect()}
    tagged = text.identify_languages(spark, small_dir).where("source = 'sample'").collect()
    right = sum(1 for r in tagged if samples[r["id"]] == r["language_code"])
    assert len(tagged) == sum(1 for s in samples if s % 5 == 0)
    assert right >= 0.85 * len(tagged)


def test_checkin_history_wants_to_talk(spark, base):
    rows = checkins.questionnaire_history(spark, base).collect()
    assert all(r["wants_to_talk"] == (r["answers"] or {}).get("q8_want_to_talk") for r in rows)


def test_roster_emails_match_python(spark, base):
    pattern = std_re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
    from wellspring.plans import roster
    for r in roster.check_roster_emails(spark, base).collect():
        want = r["email"] is not None and pattern.search(r["email"]) is not None
        assert r["email_valid"] == want, repr(r["email"])




def test_repair_matches_python(spark, base):
    rules = {r["term"]: r["target"] for r in lexicon(spark, base)
             if r["kind"] == "repair" and r["term"] and r["target"] is not None}
    terms = sorted(rules, key=len, reverse=True)

    def one_pass(s):
        out, i = [], 0
        while i < len(s):
            for t in terms:
                if s.startswith(t, i):
                    out.append(rules[t])
                    i += len(t)
                    break
            else:
                out.append(s[i])
                i += 1
        return "".join(out)

    got = {r["post_id"]: (r["normalized_text"], r["passes"]) for r in text.repair_corpus(spark, base).collect()}
    for pid, s in posts(spark, base).items():
        if s is None:
            assert got[pid] == (None, None)
            continue
        n = 0
        while True:
            nxt = one_pass(s)
            if nxt == s:
                break
            s, n = nxt, n + 1
        assert got[pid] == (s, n), pid


def test_blank_screen_matches_python(spark, base):
    got = {r["post_id"]: r["reason"] for r in text.reject_blank_text(spark, base).collect()}
    for pid, s in posts(spark, base).items():
        want = "null" if s is None else "blank" if py_markup(s.strip(WS)) == "" else None
        assert got[pid] == want, pid


def test_evaluation_matches_python(spark, base):
    gold_votes = {}
    for r in read_table(spark, base, "emotion_annotations").collect():
        e = (r["emotion"] or "").strip().lower()
        names = {"happy": "Happy", "sad": "Sad", "stress": "Stress", "angry": "Angry",
                 "fear": "Fear", "neutral": "Neutral"}
        if r["emotion"] is not None and e in names:
            gold_votes.setdefault(r["text_id"], []).append(names[e])
    gold = {}
    for t, votes in gold_votes.items():
        counts = sorted(((votes.count(v), v) for v in set(votes)), reverse=True)
        if len(counts) == 1 or counts[0][0] > counts[1][0]:
            gold[t] = counts[0][1]
    pred = {r["text_id"]: r["final_emotion"] for r in text.roll_up_emotions(spark, base).collect()}
    both = [t for t in gold if t in pred]
    got = {r["emotion"]: r for r in text.evaluate_emotion_model(spark, base).collect()}
    assert len(got) == 6
    for e, r in got.items():
        g = sum(1 for t in both if gold[t] == e)
        p = sum(1 for t in both if pred[t] == e)
        tp = sum(1 for t in both if gold[t] == e and pred[t] == e)
        assert (r["gold_n"], r["pred_n"], r["tp"]) == (g, p, tp)
        assert r["precision"] == (tp / p if p else None) and r["recall"] == (tp / g if g else None)


def test_language_mix_counts_every_post(spark, base):
    mix = text.journal_language_mix(spark, base).collect()
    assert sum(r["posts"] for r in mix) == len(posts(spark, base))
