"""Plan shape: pushed-down ranges, pruned columns, scans that do not grow."""

import re
from datetime import date

import pytest

from vigil.model import MetricSpec, PeriodSpec, Profile
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import plan_periods
from vigil.plans.jobs import Storage, profile_metrics
from vigil.workspace import new_workspace


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def scans(text):
    """File scans in the plan (each has one numbered detail section)."""
    return sum(1 for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line))


def test_two_scans_whatever_the_periods_and_metrics(spark, sf0001, capsys):
    orders = spark.read.parquet(f"{sf0001}/order_fact.parquet")
    few = [MetricRequest("Size", "*"), MetricRequest("Uniqueness", "pk")]
    many = few + [
        MetricRequest(n, c)
        for c in ("pk", "customer_id", "p_totalprice", "order_status")
        for n in ("Completeness", "CountDistinct", "Distinctness")
    ] + [MetricRequest(n, "p_totalprice") for n in ("Minimum", "Maximum", "Mean", "Sum")]
    for spec in (PeriodSpec("daily", "2024-01-01", "2024-01-04", "createdts"),
                 PeriodSpec("daily", "2024-01-01", "2024-04-01", "createdts")):
        plan = plan_periods(spec, date(2024, 3, 15))
        for reqs in (few, many):
            text = plan_text(compute_metrics(spark, orders, plan, reqs), capsys)
            assert scans(text) == 2, text


def test_range_reaches_the_scan_and_columns_are_pruned(spark, sf0001, capsys):
    orders = spark.read.parquet(f"{sf0001}/order_fact.parquet")
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-02-01", "createdts"), date(2024, 3, 15))
    text = plan_text(compute_metrics(spark, orders, plan, [MetricRequest("Sum", "p_totalprice")]), capsys)
    assert "GreaterThanOrEqual(createdts,2024-01-01T00:00)" in text
    assert "LessThan(createdts,2024-02-01T00:00)" in text
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("order_note" not in s and "currency" not in s for s in read_schemas)


@pytest.mark.parametrize("run_type, start, end", [("yearly", "2023", "2024-03-20"), ("monthly", "2024-01", "2024-03-15")])
def test_stored_value_counts_of_a_period_are_not_grouped_again(spark, sf0001, capsys, run_type, start, end):
    orders = spark.read.parquet(f"{sf0001}/order_fact.parquet")
    metrics = tuple(MetricSpec(name, "customer_id") for name in ("CountDistinct", "Uniqueness", "Distinctness"))
    profile = Profile(profile_name="p", description="", input_source="local", table_name="order_fact",
                      period=PeriodSpec(run_type, start, end, "createdts"), metrics=metrics)
    plan, stored = profile_metrics(spark, profile, orders, date(2024, 3, 15), Storage.under(new_workspace(spark, "test")))
    direct = compute_metrics(spark, orders, plan, [MetricRequest(m.name, m.instance) for m in metrics])
    assert sorted(stored.collect()) == sorted(direct.collect())
    keys = [line for line in plan_text(stored, capsys).splitlines() if line.startswith("Keys")]
    assert keys and not any("v_long" in line for line in keys)
