"""Fragments shared by the DuckDB reference statements of the operators."""

from __future__ import annotations

from .text import WS_CHARS

# Unicode white space as a DuckDB string literal body.
SQL_WS = WS_CHARS.replace("'", "''")

# Canonical mood of ``sentiment`` (trimmed, any case), else NULL.
SQL_MOOD = (f"CASE lower(trim(sentiment, '{SQL_WS}')) WHEN 'amazing' THEN 'Amazing' "
            "WHEN 'happy' THEN 'Happy' WHEN 'normal' THEN 'Normal' WHEN 'sad' THEN 'Sad' "
            "WHEN 'angry' THEN 'Angry' END")

# One row per mood entry id.
SQL_ENTRIES = "(SELECT * FROM mood_entries QUALIFY row_number() OVER (PARTITION BY id) = 1)"

# One row per check-in response id.
SQL_RESPONSES = ("(SELECT * FROM checkin_answers "
                 "QUALIFY row_number() OVER (PARTITION BY response_id) = 1)")

# Employees (legacy rows without a role count as employees).
SQL_EMPLOYEES = ("(SELECT id AS user_id, username, email FROM staff "
                 "WHERE role IS NULL OR role = 'employee')")


def sql_local(col: str) -> str:
    """Local wall time (UTC+05:30) of a UTC instant column."""
    return f"make_timestamp(epoch_us({col}) + 19800000000)"
