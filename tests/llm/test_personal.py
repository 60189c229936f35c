"""Base forms against plain regular expressions, and a pattern that must be learned.

All addresses and numbers are made up for these tests."""

import re

from wellspring.llm.personal import find_personal_data

from .conftest import odd_rows, prose

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_base_forms(table):
    texts = ["a@b.c_x@y.z,@q.w a@b@c.d é😀 joe@mail-1.example.com. x@y", "1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.255 1.2.3.40000 1..2",
             "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 1234 41111111111111110000 4111  1111 1111 1111",
             "+1 (547) 555-3286) +1+2 345 67 89 0+49.30.1234567- +1 2", "9" * 20_000 + " 1-2 3" * 5000, "@" * 5000 + "a.b" * 9000,
             "+1 ((" + "(" * 9000, "\n".join(f"u{i}@h{i}.org" for i in range(300))]
    rows = [*enumerate(texts, 100), *odd_rows()]
    got = [(r.doc_id, [tuple(s) for s in r.base]) for r in find_personal_data(table(rows)).collect()]
    assert sorted(got, key=str) == sorted(((i, expected(t)) for i, t in rows), key=str)
    assert find_personal_data(table([])).count() == 0


def test_learns_what_introduces_an_address(table):
    rows = [(i, f"{prose(i, 12)} write to: user{i}@mail.example.com {prose(50 + i, 9)}") for i in range(20)]
    rows += [(30, f"{prose(1, 9)} write to: user30[at]mail.example.com7 now"), (31, "room 12b, 3rd floor")]
    found = {r.doc_id: [tuple(s) for s in r.more] for r in find_personal_data(table(rows)).collect() if r.more}
    start = rows[20][1].index("user30")
    assert found == {30: [("email", start, start + len("user30[at]mail.example.com7"))]}


def test_learns_over_long_chains_and_long_words(table):
    # Each introduction is learned from what the one before it introduces.
    def texts(intro, names):
        return [f"{prose(1, 9)} {intro} {name} now" for name in names]
    odd = [[f"user{link}x{i}[at]mail.example" for i in range(5)] for link in range(6)]
    long = "w" * 70
    found = texts(f"first {long}", [f"user{i}@mail.example.com" for i in range(25)] + odd[0])
    for link in range(1, 6):
        found += texts(f"link{'abcdef'[link]}     {' ' * 60}to", odd[link - 1] + odd[link][:1])
        found += texts(f"more{'abcdef'[link]} to", odd[link - 1] + odd[link][1:2])
        found += texts(f"also{'abcdef'[link]} to", odd[link - 1] + odd[link][2:3])
        found += texts(f"then{'abcdef'[link]} to", odd[link - 1] + odd[link][3:4])
        found += texts(f"last{'abcdef'[link]} to", odd[link - 1] + odd[link][4:])
    rows = list(enumerate(found))
    more = {r.doc_id for r in find_personal_data(table(rows)).collect() if r.more}
    assert more == {i for i, text in rows if "[at]" in text}


def test_one_text_with_very_many_identifiers(table):
    text = " ".join(f"mail to u{i}@h{i % 90}.org" for i in range(100_000))
    found = find_personal_data(table([(1, text)])).first()
    assert [tuple(s) for s in found.base] == expected(text)
