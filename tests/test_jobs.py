"""End-to-end check and suite jobs over the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from vigil.model import PeriodSpec
from vigil.operators.metrics import compute_metrics
from vigil.operators.periods import plan_periods
from vigil.plans import folder_jobs as J
from vigil.plans.jobs import profile_requests


@pytest.fixture(scope="module")
def daily_results(spark, sf001):
    return {(r.constraint_id, r.data_date): r for r in J.run_check_job(spark, sf001).collect()}


def test_daily_check_covers_every_day_constraint_and_rule(spark, sf001, daily_results):
    check = J.suite(spark, sf001).check("orders_daily_check")
    keys = {c.key for c in check.constraints} | {r.rule_name for r in check.rules}
    days = {r[1] for r in daily_results}
    assert len(days) == 91 and min(days) == "2024-01-01" and max(days) == "2024-03-31"
    assert set(daily_results) == {(k, d) for k in keys for d in days}


def test_daily_check_rows_agree_with_verdicts_and_rules(spark, sf001, daily_results):
    for r in J.verify_table(spark, sf001).collect():
        stored = daily_results[(r.constraint_id, r.data_date)]
        assert stored.constraint_status == r.constraint_status
        assert stored.check_status == r.check_status
        if r.observed_value is None:
            assert stored.observed_value is None
        elif r.constraint_id != "orders_daily_check_07":
            assert math.isclose(stored.observed_value, r.observed_value, rel_tol=1e-9)
    for r in J.check_has_ratio(spark, sf001).collect():
        if (r.constraint_id, r.data_date) in daily_results:
            stored = daily_results[(r.constraint_id, r.data_date)]
            assert stored.constraint_status == r.constraint_status
            assert stored.check_level == "Warning"


def test_results_are_labelled_from_the_spec(daily_results):
    row = daily_results[("orders_daily_check_00", "2024-01-05")]
    assert (row.input_source, row.table_name, row.description) == ("local", "order_fact", "Checks on order_fact")
    assert str(row.run_timestamp) == "2024-03-15 06:00:00"
    assert all((r.constraint_message == "") == (r.constraint_status == "Success") for r in daily_results.values())


def test_monthly_check_levels(spark, sf001):
    rows = J.run_check_job_monthly(spark, sf001).collect()
    assert {r.data_date for r in rows} == {"2024-01-01", "2024-02-01", "2024-03-01"}
    for r in rows:
        if r.constraint_id == "hasratio_pinned":
            assert r.check_level == "Warning"
        else:
            assert r.check_level == "Error"
            assert r.check_status in ("Success", "Error")
    pinned = {r.observed_value for r in rows if r.constraint_id == "hasratio_pinned"}
    assert len(pinned) == 1


def test_relative_check_with_an_invalid_operator(spark, sf001):
    rows = {(r.constraint_id, r.data_date): r for r in J.run_check_job_relative(spark, sf001).collect()}
    assert {d for _, d in rows} == {"2024-03-12", "2024-03-13", "2024-03-14"}
    for day in ("2024-03-12", "2024-03-13", "2024-03-14"):
        bad = rows[("orders_recent_check_03", day)]
        assert bad.constraint_status == "Failure" and bad.observed_value is None
        assert all(r.check_status == "Error" for (k, d), r in rows.items() if d == day)


def test_whole_table_check(spark, sf001):
    rows = {r.constraint_id: r for r in J.run_check_job_whole_table(spark, sf001).collect()}
    assert {r.data_date for r in rows.values()} == {"2024-03-15"}
    assert all(r.check_level == "Warning" for r in rows.values())
    missing = rows["isCompare_missing"]
    assert missing.constraint_status == "Failure" and missing.observed_value is None
    addresses = spark.read.parquet(f"{sf001}/delivery_address.parquet")
    assert rows["address_check_00"].observed_value == 1.0  # address_id is unique
    n = addresses.count()
    postcode = addresses.where(F.col("postcode").isNotNull()).count() / n
    assert math.isclose(rows["address_check_01"].observed_value, postcode, rel_tol=1e-12)


def test_suite_runs_every_check_on_the_updated_history(spark, sf001):
    rows = J.run_suite_job(spark, sf001).collect()
    checks = {r.check for r in rows}
    assert checks == {"orders_daily_check", "orders_recent_check", "shipments_monthly_check", "address_check"}
    counts = {c: sum(1 for r in rows if r.check == c) for c in checks}
    assert counts == {
        "orders_daily_check": 16 * 91,
        "orders_recent_check": 5 * 3,
        "shipments_monthly_check": 6 * 3,
        "address_check": 4,
    }
    # The size comparison reads the sizes the profiles of this run wrote
    # only where they are newer than the stored ones; its verdicts exist for
    # every day either way.
    size_rows = [r for r in rows if r.constraint_id == "IsCompare_size"]
    assert len(size_rows) == 91


def test_months_from_daily_state_equal_a_direct_profile(spark, sf0001):
    found = {(r.profile_name, r.data_date, r.name, r.instance): r.value for r in J.monthly_rollup_from_daily_history(spark, sf0001).collect()}
    direct = {}
    for name, column in (("order_fact_daily", "createdts"), ("shipment_fact_daily", "received_at")):
        profile = J.suite(spark, sf0001).profile(name)
        rows = J.table(spark, sf0001, profile.table_name)
        months = plan_periods(PeriodSpec("monthly", "2024-01", "2024-04", column), J.AS_OF)
        metrics = compute_metrics(spark, rows, months, profile_requests(profile, rows.schema))
        direct |= {(name, r.data_date, r.name, r.instance): r.value for r in metrics.collect()}
    assert found == pytest.approx(direct, nan_ok=True)
