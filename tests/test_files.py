"""Upload validation, profiles and text extraction on hand-made files."""

from __future__ import annotations

import pandas as pd

from wellspring.operators import files as FL

SCHEMA = ("file_id bigint, filename string, content binary, uploaded_by string, "
          "uploaded_at timestamp, column_hint string")


def uploads(spark, rows):
    """Made-up uploads for the tests: names, bytes (including deliberately
    invalid UTF-8) and a made-up uploader address."""
    return spark.createDataFrame([(i, n, bytearray(c), "u@x.org", None, h)
                                  for i, (n, c, h) in enumerate(rows, start=1)], SCHEMA)


def test_validate_order_and_limits(spark):
    rows = [("A.CSV", b"x", None), ("csv", b"x", None), ("a.csv.gz", b"x", None),
            ("big.txt", b"a" * FL.MAX_UPLOAD_BYTES, None), ("big2.txt", b"a" * (FL.MAX_UPLOAD_BYTES + 1), None),
            ("bad.txt", b"\xff", None), ("_bom.csv", b"\xef\xbb\xbfa", None), ("empty.txt", b"", None),
            ("bad.xlsx", b"\xff", None)]
    got = {r["file_id"]: (r["ext"], r["accepted"], r["reason"])
           for r in FL.validate_files(uploads(spark, rows)).collect()}
    assert got == {1: ("csv", True, None), 2: ("", False, "bad_extension"),
                   3: ("gz", False, "bad_extension"), 4: ("txt", True, None),
                   5: ("txt", False, "too_large"), 6: ("txt", False, "not_utf8"),
                   7: ("csv", True, None), 8: ("txt", True, None), 9: ("xlsx", False, "bad_extension")}


def test_txt_lines(spark):
    rows = [("a.txt", b"a\n\nb\n", None), ("b.txt", b"", None), ("c.txt", "a b\x0bc".encode(), None),
            ("d.txt", b"a\r\nb\rc", None), ("e.txt", b"\n", None), ("f.txt", b"x" * 3 + b"\n" * 30, None)]
    got = {r["filename"]: (r["row_count"], r["preview_lines"])
           for r in FL.profile_txt(uploads(spark, rows)).collect()}
    assert got["a.txt"] == (3, ["a", "", "b"])
    assert got["b.txt"] == (0, [])
    assert got["c.txt"] == (3, ["a", "b", "c"])
    assert got["d.txt"] == (3, ["a", "b", "c"])
    assert got["e.txt"] == (1, [""])
    assert got["f.txt"][0] == 30 and len(got["f.txt"][1]) == 20


def test_csv_profile(spark):
    rows = [("a.csv", b'id,t\n1,"a\nb"\n\n2,c\n', None), ("e.csv", b"", None),
            ("h.csv", b"\xef\xbb\xbfid,id\n", None), ("r.csv", b"a,b\r\n1\r\n1,2,3", None)]
    got = {r["filename"]: (r["row_count"], r["columns"], r["preview_rows"])
           for r in FL.profile_csv(uploads(spark, rows)).collect()}
    assert got["a.csv"] == (3, ["id", "t"], [["1", "a\nb"], [], ["2", "c"]])
    assert got["e.csv"] == (0, None, None)
    assert got["h.csv"] == (0, ["﻿id", "id"], [])
    assert got["r.csv"] == (2, ["a", "b"], [["1"], ["1", "2", "3"]])


def test_extract_text(spark):
    rows = [("a.csv", b"id,t\n1,good\n2\n3, \n4,day", "nope"), ("b.csv", b"x,t,t\n1, a ,b\n", "t"),
            ("c.csv", b"", None), ("d.csv", b"h\n", None), ("e.csv", b"\nA,b\n1,2", None),
            ("f.csv", b"h\n \n", None), ("g.txt", b"  hi \n", None), ("h.txt", b"", None),
            ("i.pdf", b"x", None), ("j.txt", b"\xff", None)]
    got = {r["file_id"]: (r["text"], r["used_column"], r["error"])
           for r in FL.extract_file_text(uploads(spark, rows)).collect()}
    assert got == {1: ("good day", "t", None), 2: ("a", "t", None), 3: (None, None, "no_rows"),
                   4: (None, None, "header_only"), 5: (None, None, "no_header"),
                   6: (None, None, "no_text"), 7: ("hi", None, None), 8: ("", None, None),
                   9: (None, None, "bad_extension"), 10: (None, None, "not_utf8")}


def test_large_csv_files_are_parsed_one_by_one():
    """Made-up files of 3 MB: the records of a whole batch would fill a worker's memory."""
    batch = pd.DataFrame({"file_id": [1, 2, 3, 4], "column_hint": None,
                          "content": [b"a\n1\n", b"a,b\n" + b"x,y\n" * 750_000, b"a\n" + b"z\n" * 1_500_000, b"a\n2\n"]})
    parsed = list(FL._parse_csv_batches([batch]))
    assert [list(p["file_id"]) for p in parsed] == [[1, 2], [3, 4]]
    assert [len(r) for p in parsed for r in p["records"]] == [2, 750_001, 1_500_001, 2]
