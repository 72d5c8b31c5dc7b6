"""Scoring open runs by the chance that they become the new default.

A run becomes a default once it has lasted more than 1440 minutes. For an open run of age ``a``
minutes at a given moment the score is the empirical chance that a run which has lasted ``a``
minutes goes on past 1440: among the runs closed by then that lasted at least ``a`` minutes, the
share that lasted more than 1440. The area's own closed runs are blended with all areas' runs, which
weigh as much as ``prior_runs`` runs of the area's own, so areas with little history lean on the
global rate. Runs already older than 1440 minutes score 1.

Any number of moments is scored in one pass. Closed runs are counted by the moment that first sees
them closed and their length in minutes, so neither the global counts nor those of one area grow
with the log. :func:`weight_errors` measures candidate weights on past moments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiuslens.functions import minutes_between, ntz_literal
from radiuslens.plans.cleaning import AREA, RADIUS, TS, clean_radius_log
from radiuslens.plans.defaults import DEFAULT, MIN_MINUTES, RadiusHistory
from radiuslens.session import materialize, new_work_dir
from radiuslens.sources.store import TableStore
from radiuslens.sources.tables import RawTables

# How many runs of its own an area needs before they weigh as much as the global rate.
PRIOR_RUNS = 5.0
CANDIDATE_WEIGHTS = [0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, 1000.0]
# Days before an evaluation whose midnights the weight is chosen on.
TRAINING_DAYS = 28
EVALUATED_FROM, EVALUATED_DAYS = dt.datetime(2025, 5, 1), 30


def daily(first: dt.datetime, days: int) -> list[dt.datetime]:
    return [first + dt.timedelta(days=i) for i in range(days)]


def runs_at(runs: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """The run that each area is in at each of the ascending ``moments``: the columns of ``runs`` with
    ``as_of``, its position ``moment`` and ``age_minutes``."""
    known = F.array(*[F.struct(F.lit(i).alias("moment"), ntz_literal(t).alias("as_of")) for i, t in enumerate(moments)])
    during = F.filter(known, lambda m: (m["as_of"] >= F.col("run_start")) & (F.col("run_end").isNull() | (m["as_of"] < F.col("run_end"))))
    return runs.withColumn("_at", F.explode(during)).select(
        *runs.columns, "_at.as_of", "_at.moment", minutes_between(F.col("run_start"), F.col("_at.as_of")).alias("age_minutes")
    )


def with_evidence(states: DataFrame, runs: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Add to :func:`runs_at` rows what the runs closed by their moment say: ``area_runs_at_risk``
    (lasted at least as long), ``area_runs_qualified`` (of these, over 1440 minutes) and
    ``global_probability``. Lengths count up to 1441 minutes."""
    longest = MIN_MINUTES + 1
    within = lambda c: F.least(F.greatest(c, F.lit(0)), F.lit(longest)).cast("int")
    closed_at = F.size(F.filter(F.array(*[ntz_literal(t) for t in moments]), lambda t: t < F.col("run_end")))
    closed = runs.where(F.col("run_end") <= ntz_literal(moments[-1]))
    counts = materialize(
        closed.groupBy(AREA, closed_at.alias("closed_at"), within(F.col("duration_minutes")).alias("length")).agg(F.count("*").alias("n"))
    )
    # Every moment with every length, so each state finds its row by equality.
    cells = states.sparkSession.range(len(moments) * (longest + 1)).select(
        F.expr(f"int(id div {longest + 1})").alias("moment"), (F.col("id") % (longest + 1)).cast("int").alias("_age")
    )
    totals = counts.groupBy(F.col("closed_at").alias("moment"), F.col("length").alias("_age")).agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("_age").orderBy("moment")
    seen = cells.join(totals, ["moment", "_age"], "left").withColumn("n", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    at_least = F.sum("n").over(Window.partitionBy("moment").orderBy(F.desc("_age")))
    qualified = F.sum(F.when(F.col("_age") == longest, F.col("n"))).over(Window.partitionBy("moment"))
    overall = seen.select("moment", "_age", F.when(at_least > 0, qualified / at_least).otherwise(0.0).alias("global_probability"))

    states = states.withColumn("_age", within(F.col("age_minutes")))
    own = (
        states.select(AREA, "moment", "_age")
        .join(counts, AREA)
        .where((F.col("closed_at") <= F.col("moment")) & (F.col("length") >= F.col("_age")))
        .groupBy(AREA, "moment")
        .agg(
            F.sum("n").alias("area_runs_at_risk"),
            F.sum(F.when(F.col("length") == longest, F.col("n")).otherwise(0)).alias("area_runs_qualified"),
        )
    )
    joined = states.join(F.broadcast(overall), ["moment", "_age"], "left").join(own, [AREA, "moment"], "left")
    return joined.drop("_age").fillna(0, ["area_runs_at_risk", "area_runs_qualified"])


def chance(prior_runs: float) -> Column:
    """The score of a row from :func:`with_evidence`."""
    blended = (F.col("area_runs_qualified") + prior_runs * F.col("global_probability")) / (F.col("area_runs_at_risk") + prior_runs)
    return F.when(F.col("age_minutes") > MIN_MINUTES, 1.0).otherwise(blended)


def score_open_runs(clean_log: DataFrame, as_of: dt.datetime, prior_runs: float = PRIOR_RUNS) -> DataFrame:
    """Every area's run that is open at ``as_of``, with its chance to become the default."""
    runs = RadiusHistory(clean_log.where(F.col(TS) <= ntz_literal(as_of))).runs
    return with_evidence(runs_at(runs, [as_of]), runs, [as_of]).select(
        AREA, RADIUS, "run_start", F.col(DEFAULT).alias("default_in_force"), "age_minutes", "area_runs_at_risk", "area_runs_qualified",
        "global_probability", chance(prior_runs).alias("probability"),
    )


def past_forecasts(runs: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """The undecided runs (1440 minutes at most) at past ``moments`` with the evidence known then, and
    whether each then lasted over 1440 minutes; one without an end did."""
    undecided = runs_at(runs, moments).where(F.col("age_minutes") <= MIN_MINUTES)
    passed = F.coalesce(F.col("duration_minutes") > MIN_MINUTES, F.lit(True))
    return with_evidence(undecided, runs, moments).withColumn("passed_24h", passed)


def weight_errors(clean_log: DataFrame, before: dt.datetime, weights: list[float] = CANDIDATE_WEIGHTS) -> DataFrame:
    """(prior_runs, forecasts, mean_squared_error) of each candidate weight on the midnights of the last
    weeks whose outcomes were known ``before`` that moment. No later event is read."""
    runs = RadiusHistory(clean_log.where(F.col(TS) < ntz_literal(before))).runs
    # A run of age 0 needs a day and a minute until its outcome is known.
    past = past_forecasts(runs, daily(before - dt.timedelta(days=TRAINING_DAYS + 1), TRAINING_DAYS))
    outcome = F.col("passed_24h").cast("double")
    errors = past.agg(F.count("*").alias("n"), *[F.avg((chance(w) - outcome) ** 2).alias(f"e{i}") for i, w in enumerate(weights)])
    rows = F.array(*[F.struct(F.lit(float(w)).alias("prior_runs"), F.col("n").alias("forecasts"), F.col(f"e{i}").alias("mean_squared_error")) for i, w in enumerate(weights)])
    return errors.select(F.inline(rows))


def chosen_weight(errors: DataFrame) -> float:
    """The candidate with the smallest error; ``PRIOR_RUNS`` where nothing was forecast."""
    best = errors.where("forecasts > 0").orderBy("mean_squared_error", "prior_runs").first()
    return best["prior_runs"] if best else PRIOR_RUNS


def forecast_accuracy(clean_log: DataFrame, moments: list[dt.datetime], prior_runs: float) -> DataFrame:
    """Scores of undecided runs at past ``moments`` beside what became of them."""
    return past_forecasts(RadiusHistory(clean_log).runs, moments).select(
        "as_of", AREA, "run_start", F.col("age_minutes").cast("long").alias("age_minutes"), chance(prior_runs).alias("score"), "passed_24h"
    )


def _weight(spark: SparkSession, clean_log: DataFrame) -> float:
    """The weight chosen before the evaluated month; all candidates' errors go to the table ``weight_errors``."""
    store = TableStore(spark, new_work_dir(spark, "forecast-weights"))
    store.replace("weight_errors", weight_errors(clean_log, EVALUATED_FROM))
    return chosen_weight(store.read("weight_errors"))


def predict_default_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_radius_log(RawTables(spark, tables_dir).radius_log)
    return score_open_runs(clean, dt.datetime(2025, 5, 15, 12, 0), _weight(spark, clean))


def predict_default_change_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_radius_log(RawTables(spark, tables_dir).radius_log)
    return forecast_accuracy(clean, daily(EVALUATED_FROM, EVALUATED_DAYS), _weight(spark, clean))
