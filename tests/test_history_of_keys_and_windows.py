"""Keys that come again, moving windows and profiles of queries, on small rows."""

from datetime import date, datetime

import numpy as np
import pytest

from vigil.model import PeriodSpec
from vigil.operators.arrivals import KnownKeys, repeated_arrivals
from vigil.operators.last_known import last_known_values
from vigil.operators.periods import plan_periods
from vigil.operators.rolling import rolling_profile, write_daily_sketches
from vigil.sources.templates import scan_template


def test_keys_are_compared_with_known_ones_only(spark):
    spark.sql("DROP TABLE IF EXISTS seen_keys")
    known = KnownKeys(spark, "seen_keys", "bigint")
    rows = [(1, 1), (1, 1), (2, 1), (None, 1), (1, 2), (3, 2), (None, 2), (1, 3), (3, 3), (3, 3), (4, 3)]

    def load(*days):
        # Earlier rows are not given again.
        own = [(k, datetime(2024, 1, d, 12)) for k, d in rows if d in days]
        table = spark.createDataFrame(own, "k long, at timestamp_ntz")
        found = repeated_arrivals(table, "k", "at", date(2024, 1, days[0]), date(2024, 1, days[-1] + 1), known)
        return sorted((r.data_date[-1], r.key, r.first_date[-1], r.arrivals) for r in found.collect())

    assert load(1) == []
    assert load(2) == load(2) == [("2", 1, "1", 1)]
    assert load(3) == [("3", 1, "1", 1), ("3", 3, "2", 2)]
    assert load(2, 3) == [("2", 1, "1", 1), ("3", 1, "1", 1), ("3", 3, "2", 2)]
    assert sorted((r.key, r.first_date[-1]) for r in spark.table("seen_keys").collect()) == [(1, "1"), (2, "1"), (3, "2"), (4, "3")]
    spark.sql("DROP TABLE seen_keys")


def test_windows_from_sketches_are_near_exact_ones(spark, tmp_path):
    random = np.random.default_rng(1)
    day, who, price = random.integers(1, 10, 20_000), random.integers(0, 3000, 20_000), random.lognormal(3, 1, 20_000)
    price[:50] = np.nan
    keep = (day != 2) & (day != 3)
    rows = [(datetime(2024, 1, d, 5), w, p) for d, w, p in zip(day[keep].tolist(), who[keep].tolist(), price[keep].tolist())]
    table = spark.createDataFrame([*rows, (datetime(2024, 1, 3), None, None), (None, 1, 1.0)], "at timestamp_ntz, who long, price double")
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-10", "at"), date(2024, 2, 1))
    write_daily_sketches(table, plan, f"{tmp_path}/state", ["who"], ["price"])
    found = rolling_profile(spark, f"{tmp_path}/state", plan, 2, {"people": "who"}, {"median": ("price", 0.5), "high": ("price", 0.95)})
    found = {int(r.data_date[-2:]): r for r in found.collect()}
    assert len(found) == 9 and (found[3].size, found[3].people, found[3].median) == (1, 0.0, None)
    for d, row in found.items():
        own = keep & ((day == d) | (day == d - 1))
        assert row.size == own.sum() + (d in (3, 4))
        prices = price[own & ~np.isnan(price)]
        if len(prices):
            assert abs(row.people / len(set(who[own])) - 1) < 0.15
            for q, value in ((0.5, row.median), (0.95, row.high)):
                assert value in prices and (prices < value).mean() <= q + 0.02 and (prices <= value).mean() >= q - 0.02


def test_last_known_value_skips_dates_without_one(spark):
    at = datetime(2024, 1, 9)
    rows = [("2024-01-02", 1.0, 1), ("2024-01-04", 5.0, 1), ("2024-01-04", None, 2), ("2024-01-05", float("nan"), 1), ("2024-01-09", 9.0, 1)]
    rows = [("c", "Mean", d, "p", "s", "t", v, at.replace(hour=h)) for d, v, h in rows] + [("x", "Mean", "2024-01-03", "p", "s", "t", None, at)]
    names = "instance string, name string, data_date string, profile_name string, input_source string, table_name string, value double, run_timestamp timestamp"
    found = last_known_values(spark.createDataFrame(rows, names), date(2024, 1, 1), date(2024, 1, 6)).orderBy("instance", "as_of_date").collect()
    assert [(r.value_date, r.age_days) for r in found[:6]] == [
        (None, None), ("2024-01-02", 0), ("2024-01-02", 1), ("2024-01-02", 2), ("2024-01-05", 0), ("2024-01-05", 1)
    ]
    assert len(found) == 12 and all(r.value is None and r.value_date is None for r in found[6:])


def test_a_template_runs_once_for_each_period(spark):
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-04", "any"), date(2024, 2, 1))
    table = spark.createDataFrame([(datetime(2024, 1, d), d) for d in (1, 1, 2)], "at timestamp_ntz, n long")
    template = "select count(*) as rows, {data_date} as day from {t} where at >= {start_date} and at < {end_date}"
    found = scan_template(spark, template, plan, {"t": "loads", "start_date": "ignored"}, {"loads": table})
    assert [(r.rows, r.day, r.period_start.day) for r in found.collect()] == [(2, "2024-01-01", 1), (1, "2024-01-02", 2), (0, "2024-01-03", 3)]
    assert not spark.catalog.tableExists("loads")
    with pytest.raises(ValueError, match="other"):
        scan_template(spark, template + " and {other}", plan, {"t": "loads"}, {"loads": table})
