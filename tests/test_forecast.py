"""The risk forecast: better than any constant, and blind to what comes later."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wellspring.operators.forecast import forecast_risk
from wellspring.operators.moods import risk_transitions
from wellspring.sources.tables import read_table

from .conftest import data_root

AS_OF, END = "2025-12-01 00:00:00", "2025-12-31 00:00:00"


def test_beats_every_constant(spark):
    base = os.path.join(data_root(), "sf0.1")
    entries, staff = (read_table(spark, base, name) for name in ("mood_entries", "staff"))
    became = {r["user_id"] for r in risk_transitions(entries, staff).where(
        F.col("at_risk") & (F.col("created_at") >= AS_OF) & (F.col("created_at") < END)).select("user_id").distinct().collect()}
    found = forecast_risk(entries, staff, AS_OF).collect()
    mean = sum(r["user_id"] in became for r in found) / len(found)
    error = sum((r["risk_probability"] - (r["user_id"] in became)) ** 2 for r in found) / len(found)
    assert len(found) > 1000 and error <= 0.95 * mean * (1 - mean)


def test_who_is_forecast_and_from_what(spark, odd_dir):
    entries, staff = (read_table(spark, odd_dir, name) for name in ("mood_entries", "staff"))
    before = entries.where(F.col("created_at") < AS_OF)
    flags = {r["user_id"]: r["at_risk"] for r in risk_transitions(before, staff).groupBy("user_id").agg(
        F.max_by("at_risk", F.struct("created_at", "entry_id")).alias("at_risk")).collect()}
    roster = {r["id"] for r in staff.where("role IS NULL OR role = 'employee'").collect()}
    counts = {r["user_id"]: r["n"] for r in before.groupBy("user_id").agg(F.count_distinct("id").alias("n")).collect()}
    want = {u: n for u, n in counts.items() if u in roster and n >= 3 and not flags.get(u)}
    found, early = ({r["user_id"]: r for r in forecast_risk(e, staff, AS_OF).collect()} for e in (entries, before))
    assert {u: r["n_entries"] for u, r in found.items()} == want
    assert all(0 <= r["risk_probability"] <= 1 and abs(r["risk_probability"] - early[u]["risk_probability"]) < 0.01 for u, r in found.items())


def test_no_entries(spark, odd_dir):
    entries, staff = (read_table(spark, odd_dir, name) for name in ("mood_entries", "staff"))
    assert forecast_risk(entries.limit(0), staff, AS_OF).count() == 0
