"""Uploaded files' text, long cells, repair until settled and whole texts,
with results worked out by hand.  All file contents are made up."""

from __future__ import annotations

import pytest

from wellspring.operators import files as U
from wellspring.operators import text as X


@pytest.mark.parametrize("name,content,hint,expected", [
    ("notes.TXT", b"\xc2\xa0 fine day \n", None, ("fine day", None, None)),
    ("a.csv", b"id,note\n1,good\n2, bad \n3,\n4\n", None, ("good  bad", "note", None)),
    ("a.csv", b"id,note,id\n1,good,7\n2,bad,8\n", "id", ("1 2", "id", None)),
    ("a.csv", b"id,note\r1,\"two\nlines, one \"\"cell\"\"\"\r", "Note", ("two\nlines, one \"cell\"", "note", None)),
    ("a.csv", b"", None, (None, None, "no_rows")),
    ("a.csv", b"id,note\n", None, (None, None, "header_only")),
    ("a.csv", b"\nx\n", None, (None, None, "no_header")),
    ("a.csv", b"id,note\n1, \n2\n", None, (None, None, "no_text")),
    ("a.csv", b"\xff", None, (None, None, "not_utf8")),
    ("a.csv.gz", b"x", None, (None, None, "bad_extension")),
    ("a.csv", b"note\n" + b"y" * 1_000_000, None, ("y" * 1_000_000, "note", None)),
])
def test_extracted_text(spark, name, content, hint, expected):
    uploads = spark.createDataFrame([(1, name, bytearray(content), "a@b.example", hint)],
                                    "file_id long, filename string, content binary, uploaded_by string, column_hint string")
    row = U.extract_file_text(uploads).first()
    assert (row["text"], row["used_column"], row["error"]) == expected


def test_long_cell_is_profiled(spark):
    uploads = spark.createDataFrame([(1, "a.csv", bytearray(b"note\n" + b"y" * 1_000_000), None)],
                                    "file_id long, filename string, content binary, uploaded_by string")
    assert U.profile_csv(uploads).first()["row_count"] == 1


def test_repair_goes_on_until_nothing_changes(spark):
    rows = spark.createDataFrame([("aaaaaab",), ("b",), (None,)], "t string")
    got = [r["normalized_text"] for r in X.with_repair(rows, "t", {"ab": "b"}).collect()]
    assert got == ["b", "b", None]
    # Each pass shortens this made-up text by one letter: more passes than one level of repetition has.
    chain = spark.createDataFrame([("a" * 2500 + "b",)], "t string")
    assert X.with_repair(chain, "t", {"ab": "b"}).select("normalized_text", "passes").first() == ("b", 2500)
