"""Period planning, as of 2024-01-10."""

from datetime import date, datetime

import pytest

from vigil.model import PeriodSpec
from vigil.operators.periods import plan_periods

AS_OF = date(2024, 1, 10)


def bounds(run_type, start, end, column="createdts"):
    plan = plan_periods(PeriodSpec(run_type, start, end, column), AS_OF)
    return [(p.start, p.end) for p in plan.periods]


def d(y, m, day):
    return datetime(y, m, day)


def test_previous_day():
    assert bounds("daily", "None", "None") == [(d(2024, 1, 9), d(2024, 1, 10))]


def test_relative_start():
    assert bounds("daily", "current_date_minus_2", "None") == [
        (d(2024, 1, 8), d(2024, 1, 9)),
        (d(2024, 1, 9), d(2024, 1, 10)),
    ]


def test_relative_both():
    assert bounds("daily", "current_date_minus_3", "current_date_minus_2") == [(d(2024, 1, 7), d(2024, 1, 8))]


def test_leap_days():
    assert bounds("daily", "2024-02-28", "2024-03-01") == [
        (d(2024, 2, 28), d(2024, 2, 29)),
        (d(2024, 2, 29), d(2024, 3, 1)),
    ]


def test_empty_range_is_an_error():
    with pytest.raises(ValueError):
        bounds("daily", "2024-01-05", "2024-01-05")


def test_monthly():
    assert bounds("monthly", "2024-01", "2024-03") == [(d(2024, 1, 1), d(2024, 2, 1)), (d(2024, 2, 1), d(2024, 3, 1))]


def test_monthly_trailing_part_month_joins_the_month_before():
    assert bounds("monthly", "2024-01", "2024-03-15") == [(d(2024, 1, 1), d(2024, 2, 1)), (d(2024, 2, 1), d(2024, 3, 15))]


def test_monthly_short_range_is_one_period():
    assert bounds("monthly", "2024-01", "2024-01-15") == [(d(2024, 1, 1), d(2024, 1, 15))]


def test_monthly_without_dates_is_an_error():
    with pytest.raises(ValueError):
        bounds("monthly", "None", "None")


def test_yearly_trailing_part_year_stands_alone():
    assert bounds("yearly", "2021", "2022-01-08") == [(d(2021, 1, 1), d(2022, 1, 1)), (d(2022, 1, 1), d(2022, 1, 8))]


def test_yearly_bare_end_year_adds_no_empty_period():
    assert bounds("yearly", "2021", "2022") == [(d(2021, 1, 1), d(2022, 1, 1))]


def test_whole_table():
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-02-01", None), AS_OF)
    assert [(p.data_date, p.start, p.end) for p in plan.periods] == [("2024-01-10", None, None)]


def test_unknown_run_type_is_an_error():
    with pytest.raises(ValueError):
        bounds("Daily", "2024-01-01", "2024-01-03")
