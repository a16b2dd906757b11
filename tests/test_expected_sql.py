"""Folder jobs against plain SQL restatements run by DuckDB (sf0.01 tables)."""

import pytest

from compare import assert_same_rows
from vigil.plans import expected_sql as X
from vigil.plans import folder_jobs as J

CASES = [
    (J.metric_size, X.DAILY_ORDER_SIZE),
    (J.metric_completeness, X.DAILY_ORDER_COMPLETENESS),
    (J.metric_count_distinct, X.DAILY_ORDER_COUNT_DISTINCT),
    (J.metric_maximum, X.DAILY_ORDER_MAXIMUM),
    (J.metric_minimum, X.DAILY_ORDER_MINIMUM),
    (J.metric_mean, X.DAILY_ORDER_MEAN),
    (J.metric_sum, X.DAILY_ORDER_SUM),
    (J.metric_uniqueness, X.DAILY_ORDER_UNIQUENESS),
    (J.metric_distinctness, X.DAILY_ORDER_DISTINCTNESS),
    (J.metric_compliance, X.DAILY_ORDER_COMPLIANCE),
    (J.profile_table, X.SHIPMENT_PROFILE),
    (J.period_daily, X.PERIODS_DAILY),
    (J.period_monthly, X.PERIODS_MONTHLY),
    (J.period_yearly, X.PERIODS_YEARLY),
    (J.period_previous_day, X.PERIODS_PREVIOUS_DAY),
    (J.period_whole_table, X.PERIODS_WHOLE_TABLE),
    (J.filter_period, X.ORDERS_ON_LEAP_DAY),
    (J.filter_relative_period, X.ORDERS_RELATIVE_PERIOD),
    (J.scan_parquet_period, X.ORDERS_OF_FEBRUARY),
    (J.filter_corrupt_marker, X.SHIPMENTS_WITHOUT_MARKER),
    (J.scan_catalog_table, X.SHIPMENTS_SHIPPED_IN_FEBRUARY),
    (J.failed_constraints, X.CURRENT_FAILED_CONSTRAINTS),
    (J.mismatch_keys_job, X.ORDER_KEYS_ON_ONE_SIDE),
    (J.export_mismatch_csv_job, X.ORDER_KEYS_ON_ONE_SIDE),
    (J.reconcile_order_keys, X.DAILY_ORDER_KEYS_ON_ONE_SIDE),
    (J.upsert_metrics_job, X.CURRENT_METRICS),
    (J.upsert_check_results_job, X.CURRENT_RESULTS),
    (J.metric_anomalies_job, X.METRICS_FAR_FROM_EARLIER_ONES),
    (J.metric_lookup_as_of, X.METRICS_KNOWN_BY_EACH_DAY),
    (J.unique_across_periods, X.ORDER_KEYS_THAT_ARRIVE_AGAIN),
    (J.profile_custom_query, X.ORDERS_WITH_COUNTRY_PROFILE),
    (J.check_references, X.ORPHANED_REFERENCES),
    (J.failure_incidents_job, X.RUNS_OF_FAILURES),
    (J.suggest_constraints_job, X.CONSTRAINTS_KEPT_UNTIL_MARCH),
    (J.scan_warehouse_named_format, X.SHIPMENTS_RECEIVED_IN_FEBRUARY),
    (J.read_metrics_path, X.ALL_METRICS),
    (J.read_metrics_catalog, X.ALL_METRICS),
    (J.publish_history_partitions, X.HISTORY_PARTITIONS),
    (J.read_snapshot_job, X.SNAPSHOT_OF_FEBRUARY_14),
    (J.write_profile_state, X.DAILY_ORDER_STATE),
    (J.run_profile_job, X.DAILY_ORDER_PROFILE),
    (J.annotate_metrics_job, X.DAILY_ORDER_PROFILE),
    (J.metric_lookup, X.RULE_LOOKUP),
    (J.check_has_ratio, X.RATIO_RULES),
    (J.check_is_compare, X.COMPARE_RULES),
    (J.check_pinned_date, X.PINNED_RATIO_RULE),
    (J.run_profile_job_monthly, X.MONTHLY_ORDER_PROFILE),
    (J.run_profile_job_yearly, X.YEARLY_SHIPMENT_PROFILE),
    (J.run_profile_job_whole_table, X.WHOLE_ADDRESS_PROFILE),
    (J.run_profile_job_relative, X.RECENT_SHIPMENT_PROFILE),
    (J.incremental_profile_from_state, X.MONTHLY_FROM_DAILY_PAIRS),
    (J.check_is_complete, X.CHECKS_IS_COMPLETE),
    (J.check_has_completeness, X.CHECKS_HAS_COMPLETENESS),
    (J.check_has_size, X.CHECKS_HAS_SIZE),
    (J.check_has_sum, X.CHECKS_HAS_SUM),
    (J.check_satisfies_count, X.CHECKS_SATISFIES_COUNT),
    (J.check_satisfies, X.CHECKS_SATISFIES),
    (J.check_is_unique, X.CHECKS_IS_UNIQUE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
