"""Alerts and suite validation: properties that do not depend on message text."""

from compare import duck_rows
from vigil.plans import expected_sql as X
from vigil.plans import folder_jobs as J
from vigil.plans.validate import validate_suite


def test_mismatch_alerts_name_the_larger_side(spark, sf001):
    alerts = {r.data_date: r for r in J.alerts_mismatch(spark, sf001).collect()}
    _, keys = duck_rows(sf001, X.DAILY_ORDER_KEYS_ON_ONE_SIDE)
    days_with_keys = {row[0] for row in keys}
    assert set(alerts) == days_with_keys
    for day, a in alerts.items():
        assert a.subject == "Data Quality Check Failure Alert"
        assert a.first_count != a.second_count
        assert a.larger_side == ("first" if a.first_count > a.second_count else "second")
        larger = "pk of local.order_fact" if a.larger_side == "first" else "order_pk of local.shipment_fact"
        smaller = "order_pk of local.shipment_fact" if a.larger_side == "first" else "pk of local.order_fact"
        assert a.message.index(larger) < a.message.index(smaller)
        assert day in a.message


def test_one_uniqueness_alert_per_current_failure(spark, sf001):
    alerts = J.alerts_uniqueness(spark, sf001).collect()
    _, failed = duck_rows(
        sf001, f"SELECT \"check\", constraint_id, data_date, input_source, table_name FROM ({X.CURRENT_FAILED_CONSTRAINTS}) "
        "WHERE contains(\"constraint\", 'UniquenessConstraint')"
    )
    assert sorted((a.check, a.constraint_id, a.data_date, a.input_source, a.table_name) for a in alerts) == sorted(failed)
    assert all(a.subject == "Data Quality Check Failure Alert" for a in alerts)


def test_validate_suite_reports_each_fault_once(spark):
    profile_spec = spark.createDataFrame(
        [
            ("p", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "Completeness", "a"),
            ("p", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "Completeness", "a"),
            ("p", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "Completeness", None),
            ("p", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "Mean", "s"),
            ("p", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "Sum", "missing"),
            ("p", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "completeness", "a"),
            ("q", "d", "local", "t", "ts", "Weekly", "2024-01-01", "2024-01-02", "Size", None),
        ],
        "profile_name string, description string, input_source string, table_name string, "
        "filter_column_name string, run_type string, start_date string, end_date string, metric string, instance string",
    )
    check_spec = spark.createDataFrame(
        [
            ("k_ok", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "isComplete", "a", None, None, None, None),
            ("k_size", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "hasSize", "anything", None, ">", 1.0, None),
            ("k_op", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "hasSize", "any", None, "=>", 1.0, None),
            ("k_sum", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "HASSUM", "s", None, ">", 1.0, None),
            ("k_col", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "isUnique", "nope", None, None, None, None),
            ("k_type", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "isFresh", "a", None, None, None, None),
            ("k_pred", "c", "warn", "d", "local", "t", "ts", "daily", "2024-01-01", "2024-01-02", "satisfies", None, "a > 1", ">=", 0.5, None),
        ],
        "constraint_key string, check_name string, check_level string, description string, input_source string, "
        "table_name string, filter_column_name string, run_type string, start_date string, end_date string, "
        "constraint_type string, column_name string, predicate string, op string, threshold double, param_description string",
    )
    schema = spark.createDataFrame([], "a bigint, s string, ts timestamp_ntz").schema
    got = {(r.source, r.spec_key) for r in validate_suite(profile_spec, check_spec, {"t": schema}).collect()}
    assert got == {
        ("profile_spec", "p:Mean:s"),
        ("profile_spec", "p:Sum:missing"),
        ("profile_spec", "p:completeness:a"),
        ("profile_spec", "q:Size:"),
        ("check_spec", "k_op"),
        ("check_spec", "k_sum"),
        ("check_spec", "k_col"),
        ("check_spec", "k_type"),
    }
