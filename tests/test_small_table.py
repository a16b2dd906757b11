"""Metrics, verdicts and reconciliation on a small hand-made order table.

The table has a NULL key, a repeated key, a NULL time and an empty day, so
every edge of the definitions is exercised; expected values are worked out
by hand.
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vigil.model import Check, Constraint, PeriodSpec
from vigil.operators.checks import evaluate_constraints
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import plan_periods

ROWS = [
    (1, datetime(2024, 1, 1, 0, 0, 0), 1, 6000.0, 1),
    (2, datetime(2024, 1, 1, 8, 0, 0), 1, 5000.0, 2),
    (2, datetime(2024, 1, 1, 9, 0, 0), 0, 7000.0, 2),
    (3, datetime(2024, 1, 1, 12, 0, 0), None, 100.0, 8),
    (None, datetime(2024, 1, 1, 23, 59, 59), 1, None, 9),
    (4, datetime(2024, 1, 2, 0, 0, 0), 1, 9000.0, 5),
    (5, None, 0, 50.0, 5),
]
SCHEMA = "pk bigint, createdts timestamp_ntz, p_calculated int, p_totalprice double, p_deliveryaddress bigint"
DAYS = PeriodSpec("daily", "2024-01-01", "2024-01-04", "createdts")
AS_OF = date(2024, 1, 10)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def metric_map(df):
    return {(r.data_date, r.name, r.instance): r.value for r in df.collect()}


def test_daily_metrics(spark, orders):
    reqs = [MetricRequest("Size", "*")] + [
        MetricRequest(n, "pk")
        for n in ("Completeness", "CountDistinct", "Minimum", "Maximum", "Mean", "Sum", "Uniqueness", "Distinctness")
    ] + [MetricRequest("Sum", "p_totalprice"), MetricRequest("CountDistinct", "p_deliveryaddress"),
         MetricRequest("ComplianceCount", "p_totalprice>5000")]
    m = metric_map(compute_metrics(spark, orders, plan_periods(DAYS, AS_OF), reqs))
    expected = {
        "Size": (5, 1, 0),
        "Completeness": (0.8, 1, None),
        "CountDistinct": (3, 1, 0),
        "Minimum": (1, 4, None),
        "Maximum": (3, 4, None),
        "Mean": (2, 4, None),
        "Sum": (8, 4, None),
        "Uniqueness": (0.5, 1, None),
        "Distinctness": (0.75, 1, None),
    }
    for name, values in expected.items():
        inst = "*" if name == "Size" else "pk"
        for day, v in zip(("2024-01-01", "2024-01-02", "2024-01-03"), values):
            got = m[(day, name, inst)]
            assert (got is None and v is None) or math.isclose(got, v), (name, day, got, v)
    assert m[("2024-01-01", "Sum", "p_totalprice")] == 18100
    assert m[("2024-01-03", "Sum", "p_totalprice")] is None
    assert m[("2024-01-01", "CountDistinct", "p_deliveryaddress")] == 4
    assert m[("2024-01-01", "ComplianceCount", "p_totalprice>5000")] == 2
    assert m[("2024-01-03", "ComplianceCount", "p_totalprice>5000")] == 0


def test_uniqueness_never_exceeds_distinctness(spark, orders):
    reqs = [MetricRequest("Uniqueness", "pk"), MetricRequest("Distinctness", "pk")]
    m = metric_map(compute_metrics(spark, orders, plan_periods(DAYS, AS_OF), reqs))
    for day in ("2024-01-01", "2024-01-02"):
        assert m[(day, "Uniqueness", "pk")] <= m[(day, "Distinctness", "pk")] <= 1


def test_nan_and_huge_integers(spark):
    rows = [(9_000_000_000_000_000_000 // 10 * 9, float("nan")), (9_000_000_000_000_000_000 // 10 * 9, 1.0), (None, -2.0)]
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1), a, b) for a, b in rows], "createdts timestamp_ntz, big bigint, x double"
    )
    reqs = [MetricRequest("Sum", "big"), MetricRequest("Sum", "x"), MetricRequest("Mean", "x"),
            MetricRequest("Maximum", "x"), MetricRequest("Minimum", "x"), MetricRequest("Completeness", "x")]
    m = metric_map(compute_metrics(spark, df, plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-02", "createdts"), AS_OF), reqs))
    assert math.isclose(m[("2024-01-01", "Sum", "big")], 2 * 8_100_000_000_000_000_000)
    assert math.isnan(m[("2024-01-01", "Sum", "x")])
    assert math.isnan(m[("2024-01-01", "Mean", "x")])
    assert math.isnan(m[("2024-01-01", "Maximum", "x")])
    assert m[("2024-01-01", "Minimum", "x")] == -2.0
    assert m[("2024-01-01", "Completeness", "x")] == 1.0


CONSTRAINTS = (
    Constraint("c_complete", "isComplete", column="pk"),
    Constraint("c_unique", "isUnique", column="pk"),
    Constraint("c_sum", "hasSum", column="pk", op=">=", threshold=8.0),
    Constraint("c_completeness", "hasCompleteness", column="pk", op=">", threshold=0.8),
    Constraint("c_size", "hasSize", column="any", op="<=", threshold=1.0),
    Constraint("c_approx", "hasApproxCountDistinct", column="pk", op=">", threshold=2.0),
    Constraint("c_count", "satisfiesCount", predicate="p_totalprice>5000", op=">", threshold=1.0),
    Constraint("c_share", "satisfies", predicate="p_totalprice>5000", op=">", threshold=0.5),
    Constraint("c_bad_op", "hasSize", column="any", op="=>", threshold=1.0),
    Constraint("c_equal", "hasSize", column="any", op="=", threshold=1.0),
)


def test_verdicts(spark, orders):
    check = Check("small", "ERROR", "d", "local", "orders", DAYS, CONSTRAINTS)
    v = evaluate_constraints(spark, orders, plan_periods(DAYS, AS_OF), check)
    got = {(r.constraint_id, r.data_date): r for r in v.collect()}
    expected = {
        "c_complete": ("Failure", "Success", "Failure"),
        "c_unique": ("Failure", "Success", "Failure"),
        "c_sum": ("Success", "Failure", "Failure"),
        "c_completeness": ("Failure", "Success", "Failure"),
        "c_size": ("Failure", "Success", "Success"),
        "c_approx": ("Success", "Failure", "Failure"),
        "c_count": ("Success", "Failure", "Failure"),
        "c_share": ("Failure", "Success", "Failure"),
        "c_bad_op": ("Failure", "Failure", "Failure"),
        "c_equal": ("Failure", "Success", "Failure"),
    }
    for key, statuses in expected.items():
        for day, status in zip(("2024-01-01", "2024-01-02", "2024-01-03"), statuses):
            row = got[(key, day)]
            assert row.constraint_status == status, (key, day)
            assert (row.constraint_message == "") == (status == "Success")
    assert got[("c_bad_op", "2024-01-01")].observed_value is None
    assert got[("c_count", "2024-01-01")].observed_value == 2.0
    assert all(r.check_level == "Error" for r in got.values())
    assert all(r.check_status == "Error" for r in got.values())


def test_count_is_exact_at_the_boundary(spark):
    # 7 matching rows out of 25 must not pass "> 7".
    rows = [(datetime(2024, 1, 1, 1), 6000.0 if i < 7 else 1.0) for i in range(25)]
    df = spark.createDataFrame(rows, "createdts timestamp_ntz, p_totalprice double")
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-02", "createdts"), AS_OF)
    check = Check("b", "warning", "d", "local", "t", plan.spec,
                  (Constraint("gt7", "satisfiesCount", predicate="p_totalprice > 5000", op=">", threshold=7.0),
                   Constraint("ge7", "satisfiesCount", predicate="p_totalprice > 5000", op=">=", threshold=7.0)))
    got = {r.constraint_id: r.constraint_status for r in evaluate_constraints(spark, df, plan, check).collect()}
    assert got == {"gt7": "Failure", "ge7": "Success"}


def test_backfill_equals_periods_run_singly(spark, orders):
    reqs = [MetricRequest("CountDistinct", "pk"), MetricRequest("Sum", "p_totalprice"), MetricRequest("Size", "*")]
    whole = metric_map(compute_metrics(spark, orders, plan_periods(DAYS, AS_OF), reqs))
    for start, end in (("2024-01-01", "2024-01-02"), ("2024-01-02", "2024-01-03"), ("2024-01-03", "2024-01-04")):
        single = metric_map(compute_metrics(spark, orders, plan_periods(PeriodSpec("daily", start, end, "createdts"), AS_OF), reqs))
        for k, v in single.items():
            assert whole[k] == v


def test_whole_table_period_counts_null_times(spark, orders):
    plan = plan_periods(PeriodSpec("daily", None, None, None), AS_OF)
    m = metric_map(compute_metrics(spark, orders, plan, [MetricRequest("Size", "*")]))
    assert m == {("2024-01-10", "Size", "*"): 7.0}


def test_text_period_column_drops_marker_and_bad_text(spark):
    from vigil.functions.predicates import CORRUPT_MARKER, period_filter

    # Made-up shipping texts: clean, bare date, ISO form, marker, empty, NULL, garbage.
    rows = [("2024-02-29 10:00:00",), ("2024-02-29",), ("2024-02-10T01:02:03",), ("2024-03-01",),
            (f"2024-02-11{CORRUPT_MARKER}10:00:00",), ("",), (None,), ("yesterday",)]
    df = spark.createDataFrame(rows, "t string")
    kept = {r.t for r in df.where(period_filter(df, "t", datetime(2024, 2, 1), datetime(2024, 3, 1))).collect()}
    assert kept == {"2024-02-29 10:00:00", "2024-02-29", "2024-02-10T01:02:03"}
    assert df.where(F.col("t").isNull()).count() == 1


def test_broken_predicate_fails_its_constraint_only(spark, orders):
    check = Check("p", "warning", "d", "local", "orders", DAYS, (
        Constraint("bad", "satisfies", predicate="no_such_column > 1", op=">", threshold=0.5),
        Constraint("text", "satisfies", predicate="upper('x')", op=">", threshold=0.5),
        Constraint("good", "hasSize", column="any", op=">=", threshold=0.0),
    ))
    got = {(r.constraint_id, r.data_date): r for r in evaluate_constraints(spark, orders, plan_periods(DAYS, AS_OF), check).collect()}
    assert got[("bad", "2024-01-01")].constraint_status == "Failure"
    assert "predicate" in got[("bad", "2024-01-01")].constraint_message
    assert got[("text", "2024-01-01")].constraint_status == "Failure"
    assert got[("good", "2024-01-01")].constraint_status == "Success"
