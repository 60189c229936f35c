"""Uploaded files: validation, TXT and CSV profiles and text extraction.

Validation and TXT work are column expressions on the raw bytes.  CSV
records can hold quoted line breaks, so CSV files are parsed per file with
Python's csv module inside ``mapInPandas``; everything else stays in the JVM.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import LINE_BREAK, strip_ws

MAX_UPLOAD_BYTES = 5 * 1024 * 1024
PREVIEW_ROWS = 20
ALLOWED_EXTENSIONS = ["csv", "txt"]


def extension(filename: Column | str = "filename") -> Column:
    """Lower-cased part after the last '.', or '' without a '.'."""
    f = F.col(filename) if isinstance(filename, str) else filename
    return F.when(f.contains("."), F.lower(F.substring_index(f, ".", -1))).otherwise(F.lit(""))


def decoded(content: Column | str = "content") -> Column:
    """File bytes read as UTF-8 text."""
    c = F.col(content) if isinstance(content, str) else content
    return c.cast("string")


def is_utf8(content: Column | str = "content") -> Column:
    """True when the bytes are strictly valid UTF-8."""
    return F.is_valid_utf8(decoded(content))


def validate_files(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Accept or reject each file; the first failing check is the reason."""
    ext = extension()
    size = F.length("content").cast("bigint")
    reason = (F.when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("bad_extension"))
              .when(size > max_bytes, F.lit("too_large"))
              .when(~is_utf8(), F.lit("not_utf8")))
    return uploads.select("file_id", "filename", ext.alias("ext"), size.alias("size_bytes"),
                          reason.alias("reason")) \
        .select("file_id", "filename", "ext", "size_bytes",
                F.col("reason").isNull().alias("accepted"), "reason")


def accepted_files(uploads: DataFrame, ext: str, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Uploads with extension ``ext`` that pass the size and UTF-8 checks."""
    return uploads.where((extension() == ext) & (F.length("content") <= max_bytes) & is_utf8())


def text_lines(text: Column) -> Column:
    """Lines as str.splitlines finds them; a final break starts no new line."""
    trimmed = F.regexp_replace(text, F.lit(f"(?:{LINE_BREAK})\\z"), F.lit(""))
    return F.when(text == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, LINE_BREAK, -1))


def profile_txt(uploads: DataFrame, preview: int = PREVIEW_ROWS) -> DataFrame:
    """Line count and first ``preview`` lines of every accepted TXT file."""
    files = accepted_files(uploads, "txt").withColumn("lines", text_lines(decoded()))
    return files.select("file_id", "filename", "uploaded_by",
                        F.size("lines").cast("int").alias("row_count"),
                        F.slice("lines", 1, preview).alias("preview_lines"))


# --------------------------------------------------------------------------
# CSV, parsed per file
# --------------------------------------------------------------------------

def csv_records(text: str) -> list[list[str]]:
    """RFC 4180 records: quoted fields keep commas and line breaks, '""' is a
    quote, records end at \\n, \\r\\n or \\r, a blank line is an empty record.
    Fields may be of any length."""
    csv.field_size_limit(sys.maxsize)
    return list(csv.reader(io.StringIO(text, newline="")))


PROFILE_CSV_SCHEMA = ("file_id BIGINT, filename STRING, uploaded_by STRING, row_count INT, "
                      "columns ARRAY<STRING>, preview_rows ARRAY<ARRAY<STRING>>")


def _profile_csv_batches(batches, preview: int):
    for pdf in batches:
        out = []
        for fid, name, by, content in zip(pdf["file_id"], pdf["filename"], pdf["uploaded_by"],
                                          pdf["content"]):
            recs = csv_records(bytes(content).decode("utf-8"))
            if not recs:
                out.append((fid, name, by, 0, None, None))
            else:
                out.append((fid, name, by, len(recs) - 1, recs[0], recs[1:1 + preview]))
        yield pd.DataFrame(out, columns=["file_id", "filename", "uploaded_by", "row_count",
                                         "columns", "preview_rows"])


def profile_csv(uploads: DataFrame, preview: int = PREVIEW_ROWS) -> DataFrame:
    """Header, data-record count and first ``preview`` records of every
    accepted CSV file."""
    files = accepted_files(uploads, "csv").select("file_id", "filename", "uploaded_by", "content")
    return files.mapInPandas(lambda it: _profile_csv_batches(it, preview), PROFILE_CSV_SCHEMA)


# Records take many times the memory of the bytes they are parsed from.
BYTES_PARSED_AT_ONCE = 4 * 1024 * 1024


def _parse_csv_batches(batches):
    for pdf in batches:
        for _, files in pdf.groupby(pdf["content"].map(len).cumsum() // BYTES_PARSED_AT_ONCE):
            yield files[["file_id", "column_hint"]].assign(
                records=[csv_records(bytes(c).decode("utf-8")) for c in files["content"]])


def csv_column_text(files: DataFrame) -> DataFrame:
    """``file_id, text, used_column, error`` of parsed CSV files.

    ``files`` has ``records``, the header first, and ``column_hint``.  Python
    only parses; which column counts and which cells are blank is decided
    here, by expressions."""
    header = F.try_element_at("records", F.lit(1))
    hinted = F.coalesce(F.array_position(header, F.col("column_hint")), F.lit(0)).cast("int")
    chosen = files.withColumn("header", header).withColumn(
        "place", F.when(hinted > 0, hinted).otherwise(F.size(header)))
    values = F.transform(F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))),
                         lambda record: F.get(record, F.col("place") - 1))
    text = strip_ws(F.array_join(F.filter(values, lambda value: strip_ws(value) != ""), " "))
    error = (F.when(F.size("records") == 0, "no_rows").when(F.size("records") == 1, "header_only")
             .when(F.size("header") == 0, "no_header").when(text == "", "no_text"))
    return chosen.withColumn("error", error).select(
        "file_id", F.when(F.col("error").isNull(), text).alias("text"),
        F.when(F.col("error").isNull(), F.get("header", F.col("place") - 1)).alias("used_column"), "error")


def extract_file_text(uploads: DataFrame) -> DataFrame:
    """One analysable text per file, with no size limit: the stripped TXT
    content, or the chosen CSV column's non-blank cells joined in order."""
    ext = extension()
    base = uploads.withColumn("ext", ext).withColumn(
        "error", F.when(~F.col("ext").isin(*ALLOWED_EXTENSIONS), F.lit("bad_extension"))
        .when(~is_utf8(), F.lit("not_utf8")))
    rejected = base.where(F.col("error").isNotNull()).select(
        "file_id", F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("used_column"), "error")
    txt = base.where(F.col("error").isNull() & (F.col("ext") == "txt")).select(
        "file_id", strip_ws(decoded()).alias("text"),
        F.lit(None).cast("string").alias("used_column"), F.lit(None).cast("string").alias("error"))
    parsed = (base.where(F.col("error").isNull() & (F.col("ext") == "csv"))
              .select("file_id", "content", "column_hint")
              .mapInPandas(_parse_csv_batches, "file_id BIGINT, column_hint STRING, records ARRAY<ARRAY<STRING>>"))
    csv_part = csv_column_text(parsed)
    return rejected.unionByName(txt).unionByName(csv_part)
