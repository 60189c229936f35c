"""How likely employees are to slide into a negative streak within a month.

History is cut into periods of 30 days that end at the forecast's time.  Each
period's start gives past snapshots of employees who weren't at risk then, and
the period itself tells whether they became so.  A logistic regression learned
from these snapshots is applied to the newest one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.moods import employees
from ..functions.timefn import wall_micros
from .moods import _chunked_runs

PERIOD_DAYS = 30

FEATURES = ["recent_rate", "rate", "negative_share", "recent_share", "run", "odds", "chance", "run_chance", "episodes"]


def risk_snapshots(entries: DataFrame, staff: DataFrame, as_of: str, streak: int = 3) -> DataFrame:
    """What was known of every employee at the end of each period: ``user_id, age, n_entries, run, turned``, and FEATURES.

    ``age`` counts periods back from ``as_of``.  ``run`` is the number of negative
    entries in a row at that moment, and ``turned`` whether the risk flag turned on
    in the period that followed (NULL for age 0, which nothing has followed)."""
    end = F.lit(as_of).cast("timestamp_ntz")
    known = entries.where(F.col("created_at") < end).join(employees(staff).select(F.col("id").alias("user_id")), "user_id", "left_semi")
    rows, _ = _chunked_runs(known)
    age = F.floor((wall_micros(end) - wall_micros("created_at") - 1) / (PERIOD_DAYS * 86400 * 1_000_000))
    periods = rows.groupBy("user_id", age.alias("age")).agg(
        F.count("*").alias("n"), F.count_if("neg").alias("negative"), F.count_if(F.col("neg") & (F.col("run") == streak)).alias("turns"),
        F.max_by("run", F.struct("created_at", "id")).alias("last_run"))
    # Periods without entries count too: one small row for each since the first entry.
    every = periods.groupBy("user_id").agg(F.max("age").alias("oldest")).select("user_id", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    order = Window.partitionBy("user_id").orderBy(F.desc("age"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = every.join(periods, ["user_id", "age"], "left").na.fill(0, ["n", "negative", "turns"])
    found = filled.select(
        "user_id", "age", F.sum("n").over(so_far).alias("n_entries"), F.sum("negative").over(so_far).alias("all_negative"),
        F.last("last_run", True).over(so_far).alias("run"), F.sum("turns").over(so_far).alias("all_turns"),
        F.row_number().over(order).alias("periods"), (F.lead("turns").over(order) > 0).alias("turned"), "n", "negative",
        F.lag("n", 1, 0).over(order).alias("n_before"), F.lag("negative", 1, 0).over(order).alias("negative_before"))
    # Shares lean towards the usual one in five until there are entries enough.
    share = (F.col("all_negative") + 2) / (F.col("n_entries") + 10)
    recent = (F.col("negative") + F.col("negative_before") + share * 5) / (F.col("n") + F.col("n_before") + 5)
    rate = F.col("n_entries") / F.col("periods")
    streaks = F.greatest(rate, F.lit(0.1)) * F.pow(share, F.lit(streak))
    return found.select(
        "user_id", "age", "n_entries", "run", "turned", F.log1p("n").alias("recent_rate"), F.log1p(rate).alias("rate"),
        share.alias("negative_share"), recent.alias("recent_share"), F.log(share / (1 - share)).alias("odds"),
        F.log(streaks).alias("chance"), F.pow(share, F.lit(streak) - F.least("run", F.lit(streak))).alias("run_chance"),
        (F.col("all_turns") / F.col("periods")).alias("episodes"))


def forecast_risk(entries: DataFrame, staff: DataFrame, as_of: str, streak: int = 3) -> DataFrame:
    """``user_id, n_entries, risk_probability`` of every employee with ``streak`` entries or more who isn't at risk at ``as_of``.

    Entries at or after ``as_of`` are never read.  Without any past snapshot of
    both outcomes, everyone gets the past share of employees who became at risk."""
    snapshots = risk_snapshots(entries, staff, as_of, streak).where((F.col("n_entries") >= streak) & (F.col("run") < streak)).cache()
    past = snapshots.where("age > 0").withColumn("label", F.col("turned").cast("double"))
    now = snapshots.where("age = 0")
    mean = past.agg(F.avg("label")).first()[0] or 0.0
    if 0 < mean < 1:
        numbers = [F.col(c).cast("double").alias(c) for c in FEATURES]
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=1e-3, maxIter=50)]).fit(past.select("label", *numbers))
        chances = model.transform(now.select("user_id", "n_entries", *numbers)).select(
            "user_id", "n_entries", vector_to_array("probability")[1].alias("risk_probability"))
    else:
        chances = now.select("user_id", "n_entries", F.lit(mean).alias("risk_probability"))
    return chances
