"""Columns named like the period label, predicates that fail on a value, and
rows set apart for violating a constraint."""

from datetime import date, datetime

import pytest

from vigil.model import Check, Constraint, PeriodSpec
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import plan_periods
from vigil.operators.quarantine import split_rows
from vigil.plans import folder_jobs as jobs
from vigil.plans.jobs import Storage, run_check
from vigil.workspace import new_workspace

AS_OF = date(2024, 1, 10)
DAYS = PeriodSpec("daily", "2024-01-01", "2024-01-03", "at")


@pytest.fixture(scope="module")
def rows(spark):
    found = [
        (1, datetime(2024, 1, 1, 1), "a"),
        (1, datetime(2024, 1, 1, 2), "b"),
        (1, datetime(2024, 1, 2, 3), "c"),
        (2, datetime(2024, 1, 2, 4), None),
        (None, datetime(2024, 1, 2, 5), "c"),
        (3, None, "x"),
    ]
    return spark.createDataFrame(found, "pk bigint, at timestamp_ntz, data_date string")


def test_source_column_named_like_the_label(spark, rows):
    wanted = [MetricRequest("CountDistinct", "data_date"), MetricRequest("Completeness", "data_date"), MetricRequest("ComplianceCount", "data_date = 'c'")]
    found = {(r.data_date, r.name): r.value for r in compute_metrics(spark, rows, plan_periods(DAYS, AS_OF), wanted).collect()}
    assert found[("2024-01-01", "CountDistinct")] == 2 and found[("2024-01-02", "CountDistinct")] == 1
    assert found[("2024-01-02", "Completeness")] == pytest.approx(2 / 3)
    assert found[("2024-01-02", "ComplianceCount")] == 2


def check(*constraints):
    return Check("c", "Error", "", "local", "t", DAYS, tuple(constraints), (), save_input_data=True)


def test_predicate_that_fails_on_a_value_fails_alone(spark, rows):
    made = check(Constraint("bad", "satisfies", predicate="data_date = 1", op=">", threshold=0.0), Constraint("good", "hasSize", op=">", threshold=1.0))
    storage = Storage.under(new_workspace(spark, "test"))
    found = {(r.constraint_id, r.data_date): r for r in run_check(spark, made, rows, AS_OF, datetime(2024, 1, 10), storage).collect()}
    assert {r.constraint_status for (key, _), r in found.items() if key == "good"} == {"Success"}
    assert all("cannot be evaluated" in r.constraint_message for (key, _), r in found.items() if key == "bad")
    assert len(found) == 4


@pytest.mark.parametrize("busy_rows", [1, 1 << 20])
def test_rows_are_split_by_their_violations(spark, rows, monkeypatch, busy_rows):
    # From two rows on, or not at all, a value counts as frequent.
    monkeypatch.setattr("vigil.operators.quarantine.BUSY_ROWS", busy_rows)
    made = check(Constraint("u", "isUnique", column="pk"), Constraint("n", "isComplete", column="pk"), Constraint("p", "satisfies", predicate="data_date <> 'b'"))
    clean, bad = split_rows(rows, plan_periods(DAYS, AS_OF), made, new_workspace(spark, "test"))
    assert sorted((r["at"].hour, r["violated"]) for r in bad.collect()) == [(1, ["u"]), (2, ["p", "u"]), (4, ["p"]), (5, ["n"])]
    assert [(r["at"].hour, r["data_date"]) for r in clean.collect()] == [(3, "2024-01-02")]


def test_shipments_set_apart_by_brute_force(spark, sf0001):
    made = jobs.suite(spark, sf0001).check("shipments_monthly_check")
    plan = plan_periods(made.period, jobs.AS_OF)
    shipments = plan.assign(jobs.table(spark, sf0001, "shipment_fact")).toPandas()
    expected = {}
    for c in made.constraints:
        if c.ctype in ("isComplete", "hasCompleteness"):
            broken = shipments[c.column].isna()
        elif c.ctype == "isUnique":
            broken = shipments[c.column].notna() & shipments.duplicated(["data_date", c.column], keep=False)
        elif c.ctype == "satisfies":
            true = {r.shipment_id for r in plan.restrict(jobs.table(spark, sf0001, "shipment_fact")).where(c.predicate).collect()}
            broken = ~shipments["shipment_id"].isin(true)
        else:
            continue
        for i in shipments.loc[broken, "shipment_id"]:
            expected.setdefault(i, []).append(c.key)
    found = {r.shipment_id: r.violated for r in jobs.quarantine_shipments(spark, sf0001).collect()}
    assert found == {i: sorted(keys) for i, keys in expected.items()} and found
