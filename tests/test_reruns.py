"""Reconciliation within check jobs: right on every day, and safe to rerun."""

import dataclasses
from datetime import date, datetime, timedelta

import pytest

from vigil.model import MetricSpec, PeriodSpec, Profile
from vigil.plans import folder_jobs as J
from vigil.plans.jobs import Storage, reconcile_profiles, run_profile
from vigil.plans.suite import suite_from_spec
from vigil.sources.files import read_table
from vigil.workspace import new_workspace


def day_counts(rows):
    return {r.data_date: (r.first_count, r.second_count) for r in rows}


@pytest.fixture(scope="module")
def order_check(spark, sf0001):
    read = lambda name: read_table(spark, f"{sf0001}/{name}.parquet")
    suite = suite_from_spec(read("profile_spec"), read("check_spec"), read("metric_rule"))
    check = next(c for c in suite.checks if c.check_name == "orders_daily_check")
    return suite, check, {t: read(t) for t in ("order_fact", "shipment_fact", "delivery_address")}, read("metric_history")


def test_saved_rows_are_compared_whatever_arrives_later(spark):
    day, storage = datetime(2024, 1, 1, 12), Storage.under(new_workspace(spark, "test"))
    period = PeriodSpec("daily", "2024-01-01", "2024-01-04", "at")
    profiles = [Profile(f"{t}_daily", "", "local", t, period, (MetricSpec("Size", None),)) for t in ("a", "b")]

    def table(keys):
        rows = [(k, day + timedelta(days=d), f"own{d}") for d, ks in enumerate(keys) for k in ks]
        return spark.createDataFrame(rows, "k bigint, at timestamp_ntz, data_date string")

    then = {"a": table([[1, 2, 2, None], [5], [7]]), "b": table([[1], [6], []])}
    now = {"a": table([[1], [5, 8, 9], [7, 8]]), "b": table([[1], [6], [7, 8]])}
    for profile in profiles:
        run_profile(spark, profile, then[profile.table_name], date(2024, 1, 4), day, storage)
    sides = [(p, "k") for p in profiles]
    found = {tuple(r) for r in reconcile_profiles(spark, *sides, now, date(2024, 1, 4), storage).collect()}
    # The second day has as many keys on each side, though other ones.
    assert found == {("2024-01-01", 2, "first"), ("2024-01-01", None, "first"), ("2024-01-03", 7, "first")}
    unsaved = dataclasses.replace(storage, snapshot_root=None)
    assert {r.data_date for r in reconcile_profiles(spark, *sides, now, date(2024, 1, 4), unsaved).collect()} == {"2024-01-02"}
    own = reconcile_profiles(spark, (profiles[0], "data_date"), (profiles[1], "data_date"), now, date(2024, 1, 4), storage)
    assert [tuple(r) for r in own.collect()] == [("2024-01-03", "own2", "first")]


def test_distinct_estimates_lie_within_15_percent(spark, sf0001):
    exact = {(r.data_date, r.instance): r.value for r in J.metric_count_distinct(spark, sf0001).collect()}
    for r in J.metric_approx_count_distinct(spark, sf0001).collect():
        assert abs(r.value - exact[r.data_date, r.instance]) <= 0.15 * exact[r.data_date, r.instance]
