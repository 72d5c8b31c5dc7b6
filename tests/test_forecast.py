"""The open-run scorer agrees with a plain Python computation of the same estimate."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiuslens.plans.cleaning import clean_radius_log
from radiuslens.plans.forecast import EVALUATED_FROM, PRIOR_RUNS, chosen_weight, daily, forecast_accuracy, score_open_runs, weight_errors
from radiuslens.sources.tables import read_table
from tests.helpers import data_dir

AS_OF = dt.datetime(2025, 5, 15, 12, 0)


def minute(ts):
    return (ts.date() - dt.date(1970, 1, 1)).days * 1440 + ts.hour * 60 + ts.minute


def expected(folder):
    rows = pq.read_table(f"{data_dir(folder)}/delivery_radius_log.parquet").to_pylist()
    clean = {}
    for r in rows:
        a, v, t = r["delivery_area_id"], r["delivery_radius_meters"], r["event_started_timestamp"]
        if a is None or v is None or t is None or t > AS_OF:
            continue
        clean[(a, t)] = min(v, clean.get((a, t), v))
    by_area = defaultdict(list)
    for (a, t), v in clean.items():
        by_area[a].append((t, v))
    closed, open_runs = defaultdict(list), {}
    for a, evs in by_area.items():
        evs.sort()
        runs = []
        for t, v in evs:
            if not runs or runs[-1][1] != v:
                runs.append((t, v))
        for (s, _), (e, _) in zip(runs, runs[1:]):
            closed[a].append(minute(e) - minute(s))
        open_runs[a] = (runs[-1][0], runs[-1][1], minute(AS_OF) - minute(runs[-1][0]))
    everything = [d for ds in closed.values() for d in ds]
    out = {}
    for a, (start, radius, age) in open_runs.items():
        if age > 1440:
            out[a] = 1.0
            continue
        at_risk = [d for d in everything if d >= max(age, 0)]
        g = sum(1 for d in at_risk if d > 1440) / len(at_risk) if at_risk else 0.0
        own = [d for d in closed[a] if d >= age]
        q = sum(1 for d in own if d > max(age, 1440))
        out[a] = (q + PRIOR_RUNS * g) / (len(own) + PRIOR_RUNS)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_plain_python(spark, folder):
    clean = clean_radius_log(read_table(spark, data_dir(folder), "delivery_radius_log"))
    got = {r["delivery_area_id"]: r["probability"] for r in score_open_runs(clean, AS_OF).collect()}
    want = expected(folder)
    assert set(got) == set(want)
    for a in want:
        assert got[a] == pytest.approx(want[a], abs=1e-9)
        assert 0.0 <= got[a] <= 1.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_past_forecasts_match_single_moments_and_outcomes(spark, folder):
    """Scores of many moments equal those of one moment at a time, which never see a later event."""
    clean = clean_radius_log(read_table(spark, data_dir(folder), "delivery_radius_log"))
    moments = [dt.datetime(2025, 5, d) for d in (1, 2, 17)]
    rows = forecast_accuracy(clean, moments, 2.0).collect()
    assert len({(r["as_of"], r["delivery_area_id"]) for r in rows}) == len(rows) > 0
    events = defaultdict(list)
    for r in clean.collect():
        events[r["delivery_area_id"]].append((r["event_started_timestamp"], r["delivery_radius_meters"]))
    for moment in moments:
        alone = {r["delivery_area_id"]: r for r in score_open_runs(clean, moment, 2.0).collect() if r["age_minutes"] <= 1440}
        got = {r["delivery_area_id"]: r for r in rows if r["as_of"] == moment}
        assert set(got) == set(alone)
        for area, r in got.items():
            assert (r["run_start"], r["age_minutes"]) == (alone[area]["run_start"], alone[area]["age_minutes"])
            assert r["score"] == pytest.approx(alone[area]["probability"], abs=1e-12)
            radius = alone[area]["delivery_radius_meters"]
            ends = [t for t, v in sorted(events[area]) if t > moment and v != radius]
            assert r["passed_24h"] == (not ends or minute(ends[0]) - minute(r["run_start"]) > 1440)


def test_weight_is_chosen_on_earlier_outcomes_and_beats_the_base_rate(spark):
    clean = clean_radius_log(read_table(spark, data_dir("sf0.01"), "delivery_radius_log"))
    errors = weight_errors(clean, EVALUATED_FROM)
    earlier = weight_errors(clean.where(F.col("event_started_timestamp") < "2025-05-01"), EVALUATED_FROM)
    assert sorted(errors.collect()) == sorted(earlier.collect())
    weight = chosen_weight(errors)
    assert weight == min((r["mean_squared_error"], r["prior_runs"]) for r in errors.collect())[1]
    rows = forecast_accuracy(clean, daily(EVALUATED_FROM, 30), weight).collect()
    share = sum(r["passed_24h"] for r in rows) / len(rows)
    assert len(rows) >= 300
    assert sum((r["score"] - r["passed_24h"]) ** 2 for r in rows) / len(rows) < share * (1 - share)
