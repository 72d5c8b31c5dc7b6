"""Physical plans of the main queries: no pair-generating joins, no Python in the data path,
filters pushed into the Parquet scan and only the needed columns read."""

import pytest

from radiuslens.plans import cleaning, defaults, mart, reductions, reports
from tests.helpers import data_dir

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        defaults.default_radius_job,
        reductions.reduction_events_job,
        mart.hourly_impact_job,
        mart.hourly_impact_as_written_job,
        reports.purchases_with_radius_job,
        reports.revenue_during_reductions_job,
        reports.reduction_periods_job,
        cleaning.dedupe_purchases_job,
    ],
)
def test_no_pair_joins_or_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, op


def test_projection_prunes_columns(spark):
    text = plan_text(reports.minutes_between_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<time_received:timestamp_ntz,time_delivered:timestamp_ntz>" in text


def test_purchases_are_shuffled_once_before_they_are_sorted(spark):
    """From the scan up: reading, the shuffle, and only then sorting and combining versions."""
    steps = plan_text(cleaning.dedupe_purchases_job(spark, data_dir("sf0.001"))).splitlines()
    shuffles = [n for n, step in enumerate(steps) if "Exchange" in step]
    assert len(shuffles) == 1
    assert not [step for step in steps[shuffles[0]:] if "Sort" in step or "Aggregate" in step]
