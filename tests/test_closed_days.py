"""Days of a stream are reported once, whatever the batches and restarts."""

from datetime import date, datetime, timedelta

import pytest

from vigil.model import Check, Constraint, PeriodSpec
from vigil.operators.periods import plan_periods
from vigil.streaming.closed_days import ClosedDays
from vigil.workspace import new_workspace

DAYS = PeriodSpec("daily", "2024-01-01", "2024-01-05", "at")
CHECK = Check("c", "Error", "", "local", "t", DAYS, (
    Constraint("filled", "isComplete", column="pk"),
    Constraint("many", "hasApproxCountDistinct", column="pk", op=">=", threshold=2.0),
), (), save_input_data=False)
SCHEMA = "pk long, at timestamp_ntz, landed timestamp_ntz"


def hour(day, h=0):
    return datetime(2024, 1, day, h)


# In order of landing.  Day 1 closes on the 5th: one of its rows lands just before, one just then.
ROWS = [
    (1, hour(1, 5), hour(1, 6)),
    (1, hour(1, 5), hour(1, 6)),
    (3, hour(3, 1), hour(3, 2)),
    (4, hour(3, 1), hour(3, 2)),
    (None, hour(1, 7), hour(5) - timedelta(seconds=1)),
    (2, hour(1, 7), hour(5)),
    (8, None, hour(6, 1)),
    (None, hour(3, 2), hour(7, 1)),
]
EXPECTED = [
    ("1", "filled", 2 / 3, hour(5)),
    ("1", "many", 1.0, hour(5)),
    ("2", "filled", None, hour(6)),
    ("2", "many", 0.0, hour(6)),
]


@pytest.mark.parametrize("cuts", [[8], [5, 3], [1, 4, 1, 1, 1]])
def test_batches_do_not_change_alerts(spark, cuts):
    root = new_workspace(spark, "test")
    days = ClosedDays(plan_periods(DAYS, date(2024, 1, 10)), CHECK, "landed", root)
    rows = iter(ROWS)
    for n, size in enumerate(cuts):
        spark.createDataFrame([next(rows) for _ in range(size)], SCHEMA).coalesce(1).write.parquet(f"{root}/source/part={n}")
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/source")
        days.start(stream).awaitTermination()
    found = sorted((r.data_date[-1], r.constraint_id, r.observed_value, r.closed_at) for r in days.alerts(spark).collect())
    late = days.rows(spark, stream.schema, days.plan).where("at < '2024-01-02'")
    assert late.count() == 4
    # The last row lands after day 3 closed.
    assert found == EXPECTED


def test_repeated_batch_replaces_what_it_wrote(spark):
    root = new_workspace(spark, "test")
    days = ClosedDays(plan_periods(DAYS, date(2024, 1, 10)), CHECK, "landed", root)
    for n, rows in enumerate((ROWS[:5], ROWS[5:7], ROWS[5:7])):
        days.take(spark.createDataFrame(rows, SCHEMA), min(n, 1))
    found = sorted((r.data_date[-1], r.constraint_id, r.observed_value, r.closed_at) for r in days.alerts(spark).collect())
    assert found == EXPECTED
