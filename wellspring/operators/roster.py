"""Roster jobs: email checks, user lookups, username availability, orphaned
facts and the ordered application of account requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_is_valid
from ..session import shared_dir


def check_roster_emails(staff: DataFrame) -> DataFrame:
    """(id, email, email_valid) for every staff row."""
    return staff.select("id", "email", email_is_valid("email").alias("email_valid"))


def lookup_users(uploads: DataFrame, staff: DataFrame) -> DataFrame:
    """Resolve each upload's uploader email (exact match) to roster users;
    unmatched files keep one row with NULL user columns."""
    users = staff.where(F.col("email").isNotNull()).select(
        F.col("email").alias("uploaded_by"), F.col("id").alias("user_id"), "username", "role")
    return (uploads.select("file_id", "uploaded_by")
            .join(users, "uploaded_by", "left")
            .select("file_id", "uploaded_by", "user_id", "username", "role"))


def taken_usernames(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Sign-up requests' usernames, flagged taken when the roster has them."""
    signups = requests.where((F.col("kind") == "signup") & F.col("username").isNotNull())
    names = (staff.where(F.col("username").isNotNull()).select("username").distinct()
             .withColumn("taken", F.lit(True)))
    return (signups.select("request_id", "username").join(names, "username", "left")
            .select("request_id", "username", F.coalesce("taken", F.lit(False)).alias("taken")))


FACT_TABLES = ["mood_entries", "journal_posts", "checkin_answers", "chat_messages"]


def orphaned_facts(facts: dict[str, DataFrame], staff: DataFrame) -> DataFrame:
    """Per fact table and unknown user id, the number of rows (copies included)."""
    ids = staff.select(F.col("id").alias("user_id"))
    parts = [df.select("user_id").join(ids, "user_id", "left_anti")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "user_id", "n_rows")
             for name, df in facts.items()]
    return reduce(DataFrame.unionByName, parts)


def linked_facts(fact: DataFrame, staff: DataFrame) -> DataFrame:
    """Fact rows whose user still exists."""
    ids = staff.select(F.col("id").alias("user_id"))
    return fact.join(ids, "user_id", "left_semi")


# --------------------------------------------------------------------------
# Ordered application of account requests
# --------------------------------------------------------------------------

def _held(staff_state: DataFrame, col: str) -> DataFrame:
    """Per roster value of ``col``: whether an original row keeps it to the
    end, and otherwise the latest request key at which it was deleted."""
    return (staff_state.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.max(F.col("del_key").isNull()).alias(f"{col}_forever"),
                 F.max("del_key").alias(f"{col}_until")))


def _held_at(col: str) -> F.Column:
    return F.coalesce(F.col(f"{col}_forever") | (F.col(f"{col}_until") > F.col("key")), F.lit(False))


def apply_account_requests(staff: DataFrame, requests: DataFrame,
                           max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Apply sign-ups, verifications and deletions in (requested_at,
    request_id) order, each seeing the roster the earlier ones left.

    Returns (outcomes, new_roster).  Outcomes hold one row per request with
    ``accepted`` and a ``reason`` ('missing', 'invalid_email', 'taken',
    'unknown').

    No single task replays the whole request log.  Deletions depend only on
    earlier deletions of the same id.  A sign-up is decided once every
    earlier sign-up sharing its username or email is decided: rounds of
    group-by/join settle the earliest undecided claimant of each name and
    email until none is left, so the number of rounds is the length of the
    longest chain of competing sign-ups, not the number of requests.
    """
    spark = requests.sparkSession
    shared_dir(spark)  # rounds cut their lineage with reliable checkpoints
    key = F.struct("requested_at", "request_id")
    req = requests.withColumn("key", key)

    # Deletions: the first delete of an existing id is accepted.
    dels = req.where(F.col("kind") == "delete")
    first_del = (dels.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.min("key").alias("first_key")))
    staff_ids = staff.select(F.col("id").alias("user_id"))
    deleted = (first_del.join(staff_ids, "user_id", "left_semi")
               .select(F.col("user_id").alias("id"), F.col("first_key").alias("del_key")))
    del_out = (dels.join(deleted.select(F.col("id").alias("user_id"), "del_key"), "user_id", "left")
               .select("request_id", "kind",
                       F.when(F.col("del_key") == F.col("key"), F.lit(None))
                       .otherwise(F.lit("unknown")).alias("reason")))

    staff_state = staff.join(deleted, "id", "left")
    held_u = _held(staff_state, "username")
    held_e = _held(staff_state, "email")

    # Sign-ups: static checks, then names and emails held by original rows.
    sign = req.where(F.col("kind") == "signup")
    static_reason = (F.when(F.col("username").isNull() | F.col("email").isNull(), F.lit("missing"))
                     .when(~email_is_valid("email"), F.lit("invalid_email")))
    sign = sign.withColumn("static_reason", static_reason)
    cand = (sign.where(F.col("static_reason").isNull())
            .select("request_id", "key", "username", "email", "role")
            .join(held_u, "username", "left").join(held_e, "email", "left")
            .withColumn("status", F.when(_held_at("username") | _held_at("email"), F.lit("taken")))
            .select("request_id", "key", "username", "email", "role", "status")
            .checkpoint())

    # Rounds: settle the earliest undecided claimant of each name and email.
    for _ in range(max_rounds):
        if cand.where(F.col("status").isNull()).limit(1).count() == 0:
            break
        acc = F.col("status") == "accepted"
        und = F.col("status").isNull()

        def earliest(col: str, suffix: str) -> DataFrame:
            # Earliest accepted and earliest undecided claimant of each value.
            return (cand.where(acc | und).groupBy(col)
                    .agg(F.min(F.when(acc, F.col("key"))).alias(f"acc_{suffix}"),
                         F.min(F.when(und, F.col("key"))).alias(f"und_{suffix}")))
        c = (cand.join(earliest("username", "u"), "username", "left")
             .join(earliest("email", "e"), "email", "left"))
        decided = (F.when(F.col("status").isNotNull(), F.col("status"))
                   .when(F.coalesce((F.col("acc_u") < F.col("key")) | (F.col("acc_e") < F.col("key")),
                                    F.lit(False)), F.lit("taken"))
                   .when((F.col("und_u") == F.col("key")) & (F.col("und_e") == F.col("key")),
                         F.lit("accepted")))
        cand = (c.select("request_id", "key", "username", "email", "role",
                         decided.alias("status")).checkpoint())
    else:
        raise RuntimeError("account requests did not settle")

    accepted_signups = cand.where(F.col("status") == "accepted")
    sign_out = (sign.join(cand.select("request_id", "status"), "request_id", "left")
                .select("request_id", "kind",
                        F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
                        .when(F.col("status") == "taken", F.lit("taken")).alias("reason")))

    # Verifications: the email must be on the roster at that moment.
    first_acc_e = accepted_signups.groupBy("email").agg(F.min("key").alias("created_key"))
    ver = (req.where(F.col("kind") == "verify")
           .join(held_e, "email", "left").join(first_acc_e, "email", "left"))
    on_roster = _held_at("email") | F.coalesce(F.col("created_key") < F.col("key"), F.lit(False))
    ver = ver.withColumn("reason", F.when(F.col("email").isNull() | ~on_roster, F.lit("unknown")))
    ver_out = ver.select("request_id", "kind", "reason")

    other_out = (req.where(~F.col("kind").isin("signup", "verify", "delete") | F.col("kind").isNull())
                 .select("request_id", "kind", F.lit("unknown").alias("reason")))
    outcomes = (reduce(DataFrame.unionByName, [sign_out, ver_out, del_out, other_out])
                .withColumn("accepted", F.col("reason").isNull())
                .select("request_id", "kind", "accepted", "reason"))

    # New roster: surviving original rows plus accepted sign-ups.  New ids
    # start above every id seen in the roster or the requests.
    max_staff_id = staff.agg(F.max("id")).first()[0]
    req_bounds = requests.agg(F.max("user_id"), F.min("request_id")).first()
    base = max(v for v in (max_staff_id, req_bounds[0], 0) if v is not None) + 1
    min_req = req_bounds[1] or 0
    good_ver = ver.where(F.col("reason").isNull()).select("email", F.col("key").alias("ver_key"))
    ver_any = good_ver.groupBy("email").agg(F.lit(True).alias("verified"))
    survivors = (staff_state.where(F.col("del_key").isNull()).drop("del_key")
                 .join(ver_any, "email", "left")
                 .select("id", "username", "email",
                         F.when(F.col("verified"), F.lit(True)).otherwise(F.col("is_verified"))
                         .alias("is_verified"), "role"))
    last_ver = good_ver.groupBy("email").agg(F.max("ver_key").alias("last_ver"))
    new_users = (accepted_signups.join(last_ver, "email", "left")
                 .select((F.lit(base) + F.col("request_id") - F.lit(min_req)).alias("id"),
                         "username", "email",
                         F.coalesce(F.col("last_ver") > F.col("key"), F.lit(False)).alias("is_verified"),
                         F.coalesce("role", F.lit("employee")).alias("role")))
    return outcomes, survivors.unionByName(new_users)


# --------------------------------------------------------------------------
# Reference statements (DuckDB, over the raw tables) used by the tests
# --------------------------------------------------------------------------

LOOKUP_USERS_SQL = """
SELECT u.file_id, u.uploaded_by, s.id AS user_id, s.username, s.role
FROM uploads u LEFT JOIN staff s ON s.email = u.uploaded_by
"""

TAKEN_USERNAMES_SQL = """
SELECT r.request_id, r.username,
       EXISTS (SELECT 1 FROM staff s WHERE s.username = r.username) AS taken
FROM account_requests r WHERE r.kind = 'signup' AND r.username IS NOT NULL
"""

ENFORCE_USER_LINKS_SQL = """
SELECT table_name, user_id, count(*) AS n_rows FROM (
  SELECT 'mood_entries' AS table_name, user_id FROM mood_entries
  UNION ALL SELECT 'journal_posts', user_id FROM journal_posts
  UNION ALL SELECT 'checkin_answers', user_id FROM checkin_answers
  UNION ALL SELECT 'chat_messages', user_id FROM chat_messages)
WHERE user_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
GROUP BY ALL
"""
