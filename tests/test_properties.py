"""Metrics on generated rows against a plain-Python brute force."""

import math
from collections import Counter
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.model import PeriodSpec
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import plan_periods

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03"]
PLAN = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-04", "ts"), date(2024, 1, 10))

row = st.tuples(
    st.sampled_from([0, 1, None]),  # day index; None is a row without a time
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from([float("nan"), -1.5, 0.0, 2.25, 7.0])),
    st.one_of(st.none(), st.sampled_from(["a", "A", " a", ""])),
)

REQUESTS = [MetricRequest("Size", "*")] + [
    MetricRequest(n, c)
    for c in ("x", "y", "s")
    for n in ("Completeness", "CountDistinct", "Uniqueness", "Distinctness")
] + [MetricRequest(n, c) for c in ("x", "y") for n in ("Minimum", "Maximum", "Mean", "Sum")]


def brute(rows, day):
    kept = [r for r in rows if r[0] is not None and DAYS[r[0]] == day]
    out = {("Size", "*"): float(len(kept))}
    for i, c in ((1, "x"), (2, "y"), (3, "s")):
        vals = [r[i] for r in kept if r[i] is not None]
        n = len(vals)
        counts = Counter("nan" if isinstance(v, float) and math.isnan(v) else v for v in vals)
        out[("Completeness", c)] = n / len(kept) if kept else None
        out[("CountDistinct", c)] = float(len(counts))
        out[("Uniqueness", c)] = sum(1 for k in counts.values() if k == 1) / n if n else None
        out[("Distinctness", c)] = len(counts) / n if n else None
        if c in ("x", "y"):
            nums = [float(v) for v in vals]
            has_nan = any(math.isnan(v) for v in nums)
            finite = [v for v in nums if not math.isnan(v)]
            out[("Minimum", c)] = (min(finite) if finite else float("nan")) if nums else None
            out[("Maximum", c)] = (float("nan") if has_nan else max(nums)) if nums else None
            out[("Sum", c)] = (float("nan") if has_nan else sum(nums)) if nums else None
            out[("Mean", c)] = (float("nan") if has_nan else sum(nums) / n) if nums else None
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=25))
def test_metrics_match_brute_force(spark, rows):
    data = [(None if d is None else datetime(2024, 1, 1 + d, 5), x, y, s) for d, x, y, s in rows]
    df = spark.createDataFrame(data, "ts timestamp_ntz, x bigint, y double, s string")
    got = {(r.data_date, r.name, r.instance): r.value for r in compute_metrics(spark, df, PLAN, REQUESTS).collect()}
    for day in DAYS:
        for (name, inst), v in brute(rows, day).items():
            assert same(got[(day, name, inst)], v), (day, name, inst, got[(day, name, inst)], v)
