"""Failures explained, joined to incidents and suggested from the past; references between tables."""

import random
from datetime import date, datetime
from itertools import combinations

from vigil.model import Check, Constraint, PeriodSpec
from vigil.operators import explain, suggestions
from vigil.operators.checks import evaluate_constraints
from vigil.operators.explain import explain_failures
from vigil.operators.incidents import failure_incidents
from vigil.operators.metrics import compute_metrics
from vigil.operators.periods import plan_periods
from vigil.operators.references import Reference, check_reference
from vigil.operators.suggestions import suggest_constraints
from vigil.workspace import kept, new_workspace

AS_OF = date(2024, 1, 10)


def test_explanation_equals_an_unpruned_search(spark):
    pick = random.Random(5)
    days = PeriodSpec("daily", "2024-01-01", "2024-01-04", "at")
    rows = []
    for n in range(900):
        day, shop, kind, who = pick.randint(1, 3), pick.choice(["a", "b", None, ""]), pick.choice([0, 1, None]), pick.randint(1, 300)
        lost = (shop == "a" and kind == 1 and pick.random() < 0.6) or who == 7 or pick.random() < 0.03
        key = pick.randint(1, 20) if shop == "b" and day == 2 else 1000 + n
        rows.append((datetime(2024, 1, day, 8), None if lost and day != 3 else key, shop, kind, who))
    table = spark.createDataFrame(rows, "at timestamp_ntz, pk long, shop string, kind int, who long")
    check = Check("c", "Error", "", "local", "t", days, (
        Constraint("filled", "isComplete", column="pk"),
        Constraint("unique", "isUnique", column="pk"),
        Constraint("early", "satisfies", predicate="who < 250", op=">", threshold=0.99),
        Constraint("holds", "satisfies", predicate="who > 0", op=">", threshold=0.5),
    ), (), save_input_data=False)
    plan = plan_periods(days, AS_OF)
    found = explain_failures(table, plan, check, evaluate_constraints(spark, table, plan, check), ["shop", "kind", "who"])
    found = {(r.constraint_id, tuple(r.conditions)): (r.matched, r.violations) for r in found.collect()}

    def violates(constraint, row):
        if constraint == "unique":
            return row[1] is not None and sum(r[0] == row[0] and r[1] == row[1] for r in rows) > 1
        return row[1] is None if constraint == "filled" else row[4] >= 250

    expected = {}
    for constraint in ("filled", "unique", "early"):
        bad_rows = [violates(constraint, r) for r in rows]
        failed = {r[0] for r, bad in zip(rows, bad_rows) if bad}
        seen = [(r, bad) for r, bad in zip(rows, bad_rows) if r[0] in failed]
        total = sum(bad for _, bad in seen)
        good = {}
        for size in (1, 2, 3):
            groups = {}
            for row, bad in seen:
                names = [f"{c} is NULL" if v is None else f"{c}={v}" for c, v in zip(("shop", "kind", "who"), row[2:])]
                for part in combinations(sorted(names), size):
                    matched, violations = groups.get(part, (0, 0))
                    groups[part] = matched + 1, violations + bad
            for part, (matched, violations) in groups.items():
                enough = violations and 100 * violations >= total and 2 * violations * len(seen) >= 3 * total * matched
                if enough and not any(set(g) < set(part) for g in good):
                    good[part] = matched, violations
        expected |= {(constraint, part): counts for part, counts in good.items()}
    assert found == expected
    assert {len(conditions) for _, conditions in found} == {1, 2}


def test_an_explanation_keeps_each_row_once_and_no_counts_of_rare_values(spark, monkeypatch):
    days = PeriodSpec("daily", "2024-01-01", "2024-01-02", "at")
    rows = [(datetime(2024, 1, 1, 8), None if n % 4 == 0 else n, n) for n in range(400)]
    table = spark.createDataFrame(rows, "at timestamp_ntz, pk long, who long")
    check = Check("c", "Error", "", "local", "t", days, (
        Constraint("filled", "isComplete", column="pk"),
        Constraint("early", "satisfies", predicate="who < 100", op=">", threshold=0.9),
        Constraint("late", "satisfies", predicate="who > 300", op=">", threshold=0.9),
    ), (), save_input_data=False)
    plan = plan_periods(days, AS_OF)
    sizes = []

    def counted(df):
        out = kept(df)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(explain, "kept", counted)
    assert explain_failures(table, plan, check, evaluate_constraints(spark, table, plan, check), ["who"], least_percent=2).count() == 0
    assert max(sizes) == len(rows)


def test_incidents_end_with_the_next_pass(spark):
    # Day, verdict and run; days 3 and 6 have no result, and day 4 was run twice.
    results = [(1, "Failure", 1), (2, "Failure", 1), (4, "Failure", 1), (4, "Success", 2), (5, "Failure", 1), (5, "Failure", 1), (7, "Failure", 1)]
    rows = [(c, s, datetime(2024, 2, run), f"2024-01-0{d}") for d, s, run in results for c in ("x", None)]
    history = spark.createDataFrame(rows, "constraint_id string, constraint_status string, run_timestamp timestamp_ntz, data_date string")
    history = history.selectExpr("*", "'c' as check", "'local' as input_source", "'t' as table_name")
    found = [(r.constraint_id, r.first_date[-1], r.last_date[-1], r.failures, r.resolved_date) for r in failure_incidents(history).collect()]
    expected = [(c, *run) for c in ("x", None) for run in (("1", "2", 2, "2024-01-04"), ("5", "7", 2, None))]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert failure_incidents(history.limit(0)).count() == 0


def test_orphans_are_counted_and_set_apart(spark):
    days = PeriodSpec("daily", "2024-01-01", "2024-01-05", "at")
    rows = [(1, 5), (1, 9), (1, 9), (1, None), (2, 5), (3, None), (None, 9)]
    rows = [(v, d and datetime(2024, 1, d, 3), "note") for d, v in rows]
    table = spark.createDataFrame(rows, "ref long, at timestamp_ntz, key string")
    target = spark.createDataFrame([(5,), (5,), (None,)], "id long")
    folder = f"{new_workspace(spark, 'test')}/orphans"
    found = check_reference(table, plan_periods(days, AS_OF), Reference("r", "ref", "id"), target, folder)
    found = sorted((r.data_date[-1], r.filled, r.orphans, r.orphan_keys, r.observed_value, r.constraint_status) for r in found.collect())
    assert found == [("1", 3, 2, 1, 1 / 3, "Failure"), ("2", 1, 0, 0, 1.0, "Success"), ("3", 0, 0, 0, None, "Failure"), ("4", 0, 0, 0, None, "Failure")]
    orphaned = spark.read.parquet(folder)
    assert orphaned.columns == table.columns
    assert [tuple(r) for r in orphaned.collect()] == [(9, datetime(2024, 1, 1, 3), "note")] * 2


def test_suggestions_hold_for_the_past_only(spark):
    rows = [
        (1, 1, 5.0, "a", None), (1, 2, float("nan"), "b", None), (2, 1, 0.0, None, None), (2, 3, None, "b", None),
        (4, 7, -1.0, "c", "new"), (4, 7, 1.0, None, None), (4, 8, 1.0, None, None), (5, None, None, "a", None),
    ]
    rows = [(datetime(2024, 1, d), *rest) for d, *rest in rows]
    table = spark.createDataFrame(rows, "at timestamp_ntz, id int, price double, kind string, later string")
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-07", "at"), AS_OF)
    found = suggest_constraints(table, plan, date(2024, 1, 4))
    found = {(r.column_name, r.constraint_type): (r.threshold, r.allowed, r.failed_days) for r in found.collect()}
    assert found == {
        ("at", "isComplete"): (None, None, 0),
        ("id", "isComplete"): (None, None, 1),
        ("id", "isUnique"): (None, None, 1),
        ("id", "isNonNegative"): (None, None, 0),
        ("price", "hasCompleteness"): (0.5, None, 1),
        ("price", "isUnique"): (None, None, 1),
        ("price", "isNonNegative"): (None, None, 1),
        ("kind", "hasCompleteness"): (0.5, None, 1),
        ("kind", "isUnique"): (None, None, 0),
        ("kind", "isContainedIn"): (None, ["a", "b"], 1),
    }


def test_suggestions_count_only_values_that_one_past_day_leaves_open(spark, monkeypatch):
    counted = []

    def recorded(spark, df, plan, requests, **options):
        counted.append((len(plan.periods), {r.instance for r in requests if r.is_frequency}))
        return compute_metrics(spark, df, plan, requests, **options)

    monkeypatch.setattr(suggestions, "compute_metrics", recorded)
    # Day 2 is of middling size; "late" repeats and "words" has a third value on day 3 only.
    rows = [
        (1, 1, "a", 1, "x", None), (2, 2, "a", 2, "x", None), (2, 3, "a", 3, "y", None), (2, None, None, None, None, None),
        (3, 4, "b", 5, "x", "n"), (3, 5, "b", 5, "y", None), (3, 6, "c", 6, "z", None), (3, 7, "c", 7, "z", None),
        (5, 8, "d", 8, "x", "n"), (5, 8, "a", 8, "w", "n"),
    ]
    rows = [(datetime(2024, 1, d, n), *rest) for n, (d, *rest) in enumerate(rows)]
    table = spark.createDataFrame(rows, "at timestamp_ntz, id int, kind string, late int, words string, rare string")
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-07", "at"), AS_OF)
    found = suggest_constraints(table, plan, date(2024, 1, 5), most_values=3).where("constraint_type in ('isUnique', 'isContainedIn')")
    found = {(r.column_name, r.constraint_type): (r.allowed, r.failed_days) for r in found.collect()}
    assert found == {
        ("at", "isUnique"): (None, 0),
        ("id", "isUnique"): (None, 1),
        ("rare", "isUnique"): (None, 1),
        ("kind", "isContainedIn"): (["a", "b", "c"], 1),
        ("words", "isContainedIn"): (["x", "y", "z"], 1),
        ("rare", "isContainedIn"): (["n"], 0),
    }
    assert counted == [(1, set(table.columns)), (6, {"at", "id", "late", "words", "rare"})]
