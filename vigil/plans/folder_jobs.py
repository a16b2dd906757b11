"""Ready-made jobs over a folder of the standard tables.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet
dataset per table (``order_fact.parquet``, ``shipment_fact.parquet``,
``delivery_address.parquet``, ``metric_history.parquet``,
``check_history.parquet`` and the three suite tables ``profile_spec``,
``check_spec`` and ``metric_rule``).  They run the example suite of those
tables as of 2024-03-15 with run time 2024-03-15 06:00:00 and return a
DataFrame; jobs that write (histories, snapshots, state, exports) write under
a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

import dataclasses
from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.dates import add_months, midnight, month_start, resolve_token
from vigil.functions.predicates import period_filter, without_corrupt_marker
from vigil.model import Check, MetricSpec, PeriodSpec, Profile
from vigil.operators.anomalies import metric_anomalies
from vigil.operators.annotate import annotate_check_results, union_check_results
from vigil.operators.arrivals import KnownKeys, repeated_arrivals
from vigil.operators.checks import evaluate_constraints
from vigil.operators.explain import explain_failures
from vigil.operators.history import (
    METRICS_HISTORY_SCHEMA,
    METRICS_PARTITIONS,
    RESULTS_HISTORY_SCHEMA,
    current_rows,
    publish_partitions,
    read_metrics_history,
    read_partitioned,
    read_results_history,
    upsert_metrics,
    RESULTS_KEY,
)
from vigil.operators.incidents import failure_incidents
from vigil.operators.last_known import last_known_values
from vigil.operators.metric_rules import evaluate_rules, lookup_metrics
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import count_rows_per_period, plan_periods
from vigil.operators.quarantine import split_rows
from vigil.operators.reconcile import (
    export_mismatch_csv,
    mismatch_alerts,
    mismatch_keys,
    read_mismatch_csv,
    reconcile_by_period,
    uniqueness_alerts,
)
from vigil.operators.references import Reference, check_reference
from vigil.operators.rolling import rolling_profile, write_daily_sketches
from vigil.operators.snapshot import read_snapshot, write_snapshot
from vigil.operators.state import metrics_from_state, read_state, write_state
from vigil.operators.suggestions import suggest_constraints
from vigil.plans.jobs import Storage, profile_requests, run_check, run_profile, run_query_profile, run_suite
from vigil.plans.suite import suite_from_spec
from vigil.plans.validate import validate_suite
from vigil.sources.catalog import catalog_period_scan, register_table
from vigil.sources.files import by_partition, read_table, scan_parquet
from vigil.sources.jdbc import scan_warehouse_format
from vigil.workspace import new_workspace

AS_OF = date(2024, 3, 15)
RUN_TIMESTAMP = datetime(2024, 3, 15, 6, 0, 0)

# The first quarter of 2024, day by day, on the order creation time.
ORDER_DAYS = PeriodSpec("daily", "2024-01-01", "2024-04-01", "createdts")
SHIPMENT_DAYS = PeriodSpec("daily", "2024-01-01", "2024-04-01", "received_at")

DATA_TABLES = ("order_fact", "shipment_fact", "delivery_address")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def data_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in DATA_TABLES}


def suite(spark: SparkSession, data_dir: str):
    return suite_from_spec(
        table(spark, data_dir, "profile_spec"),
        table(spark, data_dir, "check_spec"),
        table(spark, data_dir, "metric_rule"),
    )


# ---------------------------------------------------------------- metrics


def _order_day_metric(spark: SparkSession, data_dir: str, name: str, columns) -> DataFrame:
    orders = table(spark, data_dir, "order_fact")
    plan = plan_periods(ORDER_DAYS, AS_OF)
    m = compute_metrics(spark, orders, plan, [MetricRequest(name, c) for c in columns])
    return m.select("data_date", "instance", "value")


def metric_size(spark, data_dir):
    """Rows of order_fact per day of creation."""
    return _order_day_metric(spark, data_dir, "Size", ["*"])


def metric_completeness(spark, data_dir):
    """Share of non-null values per day for several order columns."""
    cols = ["pk", "p_calculated", "p_totalprice", "p_deliveryaddress", "order_status", "order_note"]
    return _order_day_metric(spark, data_dir, "Completeness", cols)


def metric_count_distinct(spark, data_dir):
    """Exact distinct non-null values per day (text compared exactly)."""
    return _order_day_metric(spark, data_dir, "CountDistinct", ["pk", "customer_id", "p_deliveryaddress", "order_status"])


def metric_maximum(spark, data_dir):
    return _order_day_metric(spark, data_dir, "Maximum", ["p_totalprice", "pk", "p_calculated"])


def metric_minimum(spark, data_dir):
    return _order_day_metric(spark, data_dir, "Minimum", ["p_totalprice", "pk", "p_calculated"])


def metric_mean(spark, data_dir):
    return _order_day_metric(spark, data_dir, "Mean", ["p_totalprice", "p_calculated"])


def metric_sum(spark, data_dir):
    """Daily sums; integers are summed exactly, beyond the 64-bit range."""
    return _order_day_metric(spark, data_dir, "Sum", ["pk", "p_totalprice", "p_calculated"])


def metric_uniqueness(spark, data_dir):
    return _order_day_metric(spark, data_dir, "Uniqueness", ["pk", "customer_id", "p_deliveryaddress"])


def metric_distinctness(spark, data_dir):
    return _order_day_metric(spark, data_dir, "Distinctness", ["pk", "customer_id", "p_deliveryaddress"])


def metric_approx_count_distinct(spark, data_dir):
    """HyperLogLog estimate (2% relative standard error) of distinct values per day."""
    return _order_day_metric(spark, data_dir, "ApproxCountDistinct", ["pk", "customer_id", "p_deliveryaddress"])


def metric_compliance(spark, data_dir):
    """Per day, share and count of order rows meeting each predicate of the suite."""
    spec = table(spark, data_dir, "check_spec")
    preds = sorted(
        r["predicate"]
        for r in spec.where((F.col("table_name") == "order_fact") & F.col("predicate").isNotNull())
        .select("predicate")
        .distinct()
        .collect()
    )
    orders = table(spark, data_dir, "order_fact")
    plan = plan_periods(ORDER_DAYS, AS_OF)
    requests = [MetricRequest(k, p) for p in preds for k in ("Compliance", "ComplianceCount")]
    m = compute_metrics(spark, orders, plan, requests)
    share = m.where(F.col("name") == "Compliance").select("data_date", F.col("instance").alias("predicate"), "value")
    count = m.where(F.col("name") == "ComplianceCount").select(
        "data_date", F.col("instance").alias("predicate"), F.col("value").cast("bigint").alias("matches")
    )
    return share.join(count, ["data_date", "predicate"]).select("data_date", "predicate", "matches", "value")


def profile_table(spark, data_dir):
    """A wide profile of the whole shipment table in one job."""
    ships = table(spark, data_dir, "shipment_fact")
    plan = plan_periods(PeriodSpec("daily", None, None, None), AS_OF)
    requests = [MetricRequest("Size", "*")]
    for c in ["order_pk", "carrier", "shipped_at_text", "tracking_code", "declared_value", "weight_kg"]:
        requests += [MetricRequest(n, c) for n in ("Completeness", "CountDistinct", "Uniqueness", "Distinctness")]
    for c in ["order_pk", "weight_kg", "declared_value"]:
        requests += [MetricRequest(n, c) for n in ("Minimum", "Maximum", "Mean", "Sum")]
    return compute_metrics(spark, ships, plan, requests).select("name", "instance", "value")


# ---------------------------------------------------------------- periods and filters


def _period_rows(spark, data_dir, spec: PeriodSpec) -> DataFrame:
    return count_rows_per_period(spark, table(spark, data_dir, "order_fact"), plan_periods(spec, AS_OF))


def period_daily(spark, data_dir):
    return _period_rows(spark, data_dir, PeriodSpec("daily", "2024-01-01", "2024-04-05", "createdts"))


def period_monthly(spark, data_dir):
    return _period_rows(spark, data_dir, PeriodSpec("monthly", "2024-01", "2024-03-15", "createdts"))


def period_yearly(spark, data_dir):
    return _period_rows(spark, data_dir, PeriodSpec("yearly", "2023", "2024-02-10", "createdts"))


def period_previous_day(spark, data_dir):
    return _period_rows(spark, data_dir, PeriodSpec("daily", "None", "None", "createdts"))


def period_whole_table(spark, data_dir):
    return _period_rows(spark, data_dir, PeriodSpec("daily", "None", "None", None))


def filter_period(spark, data_dir):
    """Order rows created on the leap day 2024-02-29."""
    path = f"{data_dir.rstrip('/')}/order_fact.parquet"
    return scan_parquet(spark, path, "createdts", datetime(2024, 2, 29), datetime(2024, 3, 1))


def filter_relative_period(spark, data_dir):
    """Order rows from ``current_date_minus_10`` to ``current_date_minus_2``."""
    orders = table(spark, data_dir, "order_fact")
    start = resolve_token("current_date_minus_10", AS_OF).value
    end = resolve_token("current_date_minus_2", AS_OF).value
    return orders.where(period_filter(orders, "createdts", midnight(start), midnight(end)))


def filter_corrupt_marker(spark, data_dir):
    """Shipments whose time text does not carry the mis-encoded marker."""
    ships = table(spark, data_dir, "shipment_fact")
    return ships.where(without_corrupt_marker(F.col("shipped_at_text")))


def scan_parquet_period(spark, data_dir):
    """February 2024 of order_fact read from Parquet with the range pushed down."""
    path = f"{data_dir.rstrip('/')}/order_fact.parquet"
    return scan_parquet(spark, path, "createdts", datetime(2024, 2, 1), datetime(2024, 3, 1))


def scan_warehouse_named_format(spark, data_dir):
    """Shipments received in February, through a reader format given by name."""
    options = {"path": f"{data_dir.rstrip('/')}/shipment_fact.parquet"}
    return scan_warehouse_format(
        spark, "parquet", options, "received_at", midnight(date(2024, 2, 1)), midnight(date(2024, 3, 1))
    )


def scan_catalog_table(spark, data_dir):
    """February 2024 of shipment_fact through the catalog, on its raw time text."""
    ws = new_workspace(spark, "catalog")
    name = register_table(
        spark, table(spark, data_dir, "shipment_fact"), f"{ws}/shipment_fact", "shipment_fact_" + ws.rsplit("-", 1)[-1]
    )
    return catalog_period_scan(spark, name, "shipped_at_text", datetime(2024, 2, 1), datetime(2024, 3, 1))


# ---------------------------------------------------------------- checks


def _verdicts_of_type(spark, data_dir, ctype: str) -> DataFrame:
    tables = data_tables(spark, data_dir)
    out = None
    for check in suite(spark, data_dir).checks:
        keep = tuple(c for c in check.constraints if c.ctype == ctype)
        if not keep:
            continue
        narrowed = dataclasses.replace(check, constraints=keep, rules=())
        plan = plan_periods(check.period, AS_OF)
        v = evaluate_constraints(spark, tables[check.table_name], plan, narrowed).select(
            "constraint_id", "data_date", "observed_value", "constraint_status"
        )
        out = v if out is None else out.unionByName(v)
    if out is None:
        return spark.createDataFrame([], "constraint_id string, data_date string, observed_value double, constraint_status string")
    return out


def check_is_complete(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "isComplete")


def check_is_unique(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "isUnique")


def check_has_sum(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "hasSum")


def check_has_completeness(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "hasCompleteness")


def check_has_size(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "hasSize")


def check_has_approx_count_distinct(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "hasApproxCountDistinct")


def check_satisfies_count(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "satisfiesCount")


def check_satisfies(spark, data_dir):
    return _verdicts_of_type(spark, data_dir, "satisfies")


VERIFY_COLUMNS = ["check", "check_level", "check_status", "constraint_id", "data_date", "constraint_status", "observed_value"]


def _verify(spark, data_dir, check_name: str) -> tuple[Check, DataFrame]:
    check = suite(spark, data_dir).check(check_name)
    plan = plan_periods(check.period, AS_OF)
    source = table(spark, data_dir, check.table_name)
    return check, evaluate_constraints(spark, source, plan, dataclasses.replace(check, rules=()))


def verify_table(spark, data_dir):
    """All row constraints of orders_daily_check per day, with the day's check status."""
    _, v = _verify(spark, data_dir, "orders_daily_check")
    return v.select(*VERIFY_COLUMNS)


def annotate_check_results_job(spark, data_dir):
    """Verdicts of orders_daily_check labelled with run, period, source and table."""
    check, v = _verify(spark, data_dir, "orders_daily_check")
    return annotate_check_results(v, RUN_TIMESTAMP, check.input_source, check.table_name, check.description)


def _rules_of(spark, data_dir, kind: str | None = None, names=None):
    rules = [r for c in suite(spark, data_dir).checks for r in c.rules]
    if kind is not None:
        rules = [r for r in rules if r.kind == kind]
    if names is not None:
        rules = [r for r in rules if r.rule_name in names]
    return rules


def union_check_results_job(spark, data_dir):
    """Row-constraint verdicts of orders_daily_check followed by its metric-rule verdicts."""
    check, v = _verify(spark, data_dir, "orders_daily_check")
    plan = plan_periods(check.period, AS_OF)
    rules = evaluate_rules(spark, table(spark, data_dir, "metric_history"), plan, check.rules, AS_OF, check.check_name)
    return union_check_results(v.select(*VERIFY_COLUMNS), rules.select(*VERIFY_COLUMNS))


def metric_lookup(spark, data_dir):
    """Stored value of both metrics of every rule for each day of the quarter."""
    plan = plan_periods(ORDER_DAYS, AS_OF)
    return lookup_metrics(spark, table(spark, data_dir, "metric_history"), plan, _rules_of(spark, data_dir), AS_OF)


RULE_COLUMNS = ["constraint_id", "data_date", "observed_value", "constraint_status", "check_level", "check_status"]


def check_has_ratio(spark, data_dir):
    plan = plan_periods(ORDER_DAYS, AS_OF)
    r = evaluate_rules(spark, table(spark, data_dir, "metric_history"), plan, _rules_of(spark, data_dir, "ratio"), AS_OF)
    return r.select(*RULE_COLUMNS)


def check_is_compare(spark, data_dir):
    plan = plan_periods(ORDER_DAYS, AS_OF)
    r = evaluate_rules(spark, table(spark, data_dir, "metric_history"), plan, _rules_of(spark, data_dir, "compare"), AS_OF)
    return r.select(*RULE_COLUMNS, "second_value")


def check_pinned_date(spark, data_dir):
    """The pinned-date ratio rule of shipments_monthly_check on that check's months."""
    check = suite(spark, data_dir).check("shipments_monthly_check")
    plan = plan_periods(check.period, AS_OF)
    rules = [r for r in check.rules if r.rule_date]
    r = evaluate_rules(spark, table(spark, data_dir, "metric_history"), plan, rules, AS_OF, check.check_name)
    return r.select("constraint_id", "data_date", "observed_value", "constraint_status")


def failed_constraints(spark, data_dir):
    """Current (newest) results of the results history that failed."""
    current = current_rows(table(spark, data_dir, "check_history"), RESULTS_KEY)
    return current.where(F.col("constraint_status") == "Failure")


def alerts_uniqueness(spark, data_dir):
    """One alert per current failed uniqueness constraint."""
    return uniqueness_alerts(current_rows(table(spark, data_dir, "check_history"), RESULTS_KEY))


def metric_anomalies_job(spark, data_dir):
    """Current metrics of the history, judged by the earlier values of each."""
    return metric_anomalies(table(spark, data_dir, "metric_history"))


def metric_lookup_as_of(spark, data_dir):
    """For every monitored metric and day of the quarter, the last value known by then."""
    return last_known_values(table(spark, data_dir, "metric_history"), date(2024, 1, 1), date(2024, 3, 31))


def unique_across_periods(spark, data_dir):
    """Order keys that arrive again on a later load day.

    The loads are run month by month, as they come in: each is compared with the keys
    that the months before left in a table.
    """
    orders = table(spark, data_dir, "order_fact")
    known = KnownKeys(spark, f"order_keys_{uuid4().hex[:12]}", orders.schema["pk"].dataType.simpleString())
    first, last = orders.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
    found = spark.createDataFrame([], "data_date string, pk bigint, first_date string, arrivals bigint")
    month = first and month_start(first)
    while month and month <= last:
        after = add_months(month, 1)
        found = found.union(repeated_arrivals(orders, "pk", "loaded_at", month, after, known))
        month = after
    return found


def rolling_order_profile(spark, data_dir):
    """Orders, customers and prices of the four weeks up to each day of the quarter,
    from daily sketches."""
    plan, folder = plan_periods(ORDER_DAYS, AS_OF), f"{new_workspace(spark, 'sketches')}/orders"
    write_daily_sketches(table(spark, data_dir, "order_fact"), plan, folder, ["customer_id"], ["p_totalprice"])
    prices = {"median_price": ("p_totalprice", 0.5), "p95_price": ("p_totalprice", 0.95)}
    return rolling_profile(spark, folder, plan, 28, {"customers": "customer_id"}, prices)


def quarantine_shipments(spark, data_dir):
    """Shipments that violate a row constraint of their monthly check; the clean
    ones go to a table beside them."""
    check = suite(spark, data_dir).check("shipments_monthly_check")
    shipments = table(spark, data_dir, "shipment_fact")
    return split_rows(shipments, plan_periods(check.period, AS_OF), check, new_workspace(spark, "quarantine"))[1]


def check_references(spark, data_dir):
    """Per day, whether orders point to existing addresses and shipments to existing
    orders; the orphaned rows go to a quarantine table for each reference."""
    tables, root = data_tables(spark, data_dir), new_workspace(spark, "orphans")
    orders, shipments, addresses = (tables[t] for t in ("order_fact", "shipment_fact", "delivery_address"))
    to_address = Reference("order_address", "p_deliveryaddress", "address_id")
    to_order = Reference("shipment_order", "order_pk", "pk")
    return check_reference(
        orders, plan_periods(ORDER_DAYS, AS_OF), to_address, addresses, f"{root}/{to_address.name}"
    ).unionByName(check_reference(shipments, plan_periods(SHIPMENT_DAYS, AS_OF), to_order, orders, f"{root}/{to_order.name}"))


def failure_incidents_job(spark, data_dir):
    """Failures of the results history on successive dates, as incidents with start and end."""
    return failure_incidents(table(spark, data_dir, "check_history"))


def suggest_constraints_job(spark, data_dir):
    """What orders and shipments kept to in January and February, and on how many days of
    March they no longer did."""
    found = [
        suggest_constraints(table(spark, data_dir, name), plan_periods(days, AS_OF), date(2024, 3, 1)).select(F.lit(name).alias("table_name"), "*")
        for name, days in (("order_fact", ORDER_DAYS), ("shipment_fact", SHIPMENT_DAYS))
    ]
    return found[0].unionByName(found[1])


def explain_failed_constraint(spark, data_dir):
    """The channels, currencies, statuses, flags and customers among which the violations of
    the daily order check gather, on the days that fail it."""
    check = suite(spark, data_dir).check("orders_daily_check")
    orders, plan = table(spark, data_dir, "order_fact"), plan_periods(check.period, AS_OF)
    columns = ["channel", "currency", "order_status", "p_calculated", "customer_id"]
    return explain_failures(orders, plan, check, evaluate_constraints(spark, orders, plan, check), columns)


# ---------------------------------------------------------------- reconciliation


def mismatch_keys_job(spark, data_dir):
    """Order keys present in only one of order_fact.pk and shipment_fact.order_pk."""
    return mismatch_keys(table(spark, data_dir, "order_fact"), "pk", table(spark, data_dir, "shipment_fact"), "order_pk")


def export_mismatch_csv_job(spark, data_dir):
    """The one-side-only keys exported as CSV (header ``key,side``) and read back."""
    folder = f"{new_workspace(spark, 'export')}/mismatch"
    export_mismatch_csv(mismatch_keys_job(spark, data_dir), folder)
    return read_mismatch_csv(spark, folder)


def _order_vs_shipment_days(spark, data_dir):
    orders = table(spark, data_dir, "order_fact")
    ships = table(spark, data_dir, "shipment_fact")
    o_plan = plan_periods(ORDER_DAYS, AS_OF)
    s_plan = plan_periods(SHIPMENT_DAYS, AS_OF)
    o = o_plan.restrict(orders)
    s = s_plan.restrict(ships)
    first = o.select(o_plan.label(o).alias("data_date"), F.col("pk").alias("key"))
    second = s.select(s_plan.label(s).alias("data_date"), F.col("order_pk").alias("key"))
    return reconcile_by_period(first, second, max_periods=len(o_plan.periods))


FIRST_SIDE = "pk of local.order_fact"
SECOND_SIDE = "order_pk of local.shipment_fact"


def reconcile_order_keys(spark, data_dir):
    """Per day with differing distinct key counts, the keys on one side only;
    exported per day as CSV with an alert row per day."""
    mism, counts = _order_vs_shipment_days(spark, data_dir)
    ws = new_workspace(spark, "reconcile")
    export_mismatch_csv(mism, f"{ws}/keys", ["data_date"])
    mismatch_alerts(counts, FIRST_SIDE, SECOND_SIDE, f"{ws}/keys").write.mode("overwrite").parquet(f"{ws}/alerts")
    return read_mismatch_csv(spark, f"{ws}/keys", partitions="data_date string").select("data_date", "key", "side")


def alerts_mismatch(spark, data_dir):
    """One alert per day on which distinct order keys and shipped order keys differ in number."""
    _, counts = _order_vs_shipment_days(spark, data_dir)
    ws = new_workspace(spark, "reconcile")
    return mismatch_alerts(counts, FIRST_SIDE, SECOND_SIDE, f"{ws}/keys")


# ---------------------------------------------------------------- histories


def _history_copy(spark, data_dir, name, schema, key, partitions, batches=1):
    """Upsert every row of a stored history table, in batches, into a new history."""
    from vigil.operators.history import upsert

    rows = table(spark, data_dir, name)
    path = f"{new_workspace(spark, 'history')}/{name}"
    # Batches split the rows by a hash of all columns: every row lands in
    # exactly one batch, versions of one key may land in different ones.
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(batches))
    for b in range(batches):
        upsert(spark, rows.where(bucket == b), path, schema, key, partitions)
    return path


def upsert_metrics_job(spark, data_dir):
    """metric_history merged into an empty history."""
    from vigil.operators.history import METRICS_KEY

    path = _history_copy(spark, data_dir, "metric_history", METRICS_HISTORY_SCHEMA, METRICS_KEY, METRICS_PARTITIONS)
    return read_metrics_history(spark, path)


def upsert_check_results_job(spark, data_dir):
    """check_history merged into an empty results history."""
    from vigil.operators.history import RESULTS_PARTITIONS

    path = _history_copy(spark, data_dir, "check_history", RESULTS_HISTORY_SCHEMA, RESULTS_KEY, RESULTS_PARTITIONS)
    return read_results_history(spark, path)


def read_metrics_path(spark, data_dir):
    """metric_history written partitioned, then read back with its declared schema."""
    path = f"{new_workspace(spark, 'history')}/metrics"
    rows = by_partition(table(spark, data_dir, "metric_history"), METRICS_PARTITIONS)
    rows.write.mode("overwrite").partitionBy(*METRICS_PARTITIONS).parquet(path)
    return read_partitioned(spark, path, METRICS_HISTORY_SCHEMA)


def read_metrics_catalog(spark, data_dir):
    """metric_history registered as a catalog table and read by its name."""
    ws = new_workspace(spark, "catalog")
    name = register_table(
        spark,
        table(spark, data_dir, "metric_history"),
        f"{ws}/metric_history",
        "metric_history_" + ws.rsplit("-", 1)[-1],
        partitions=METRICS_PARTITIONS,
        schema=METRICS_HISTORY_SCHEMA,
    )
    return spark.table(name).select(*METRICS_HISTORY_SCHEMA.fieldNames())


def publish_history_partitions(spark, data_dir):
    """After an upsert of metric_history, the partitions visible through the catalog."""
    ws = new_workspace(spark, "publish")
    path = f"{ws}/metrics"
    rows = table(spark, data_dir, "metric_history")
    upsert_metrics(spark, rows, path)
    name = "metrics_history_" + ws.rsplit("-", 1)[-1]
    for _ in range(2):  # registering twice is harmless
        publish_partitions(spark, name, path, METRICS_HISTORY_SCHEMA, METRICS_PARTITIONS)
    return spark.table(name).groupBy(*METRICS_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- snapshots and state


def read_snapshot_job(spark, data_dir):
    """Snapshots of order_fact_daily for 2024-02-10..16, then 2024-02-14 read back."""
    profile = suite(spark, data_dir).profile("order_fact_daily")
    orders = table(spark, data_dir, "order_fact")
    plan = plan_periods(dataclasses.replace(profile.period, start="2024-02-10", end="2024-02-17"), AS_OF)
    root = f"{new_workspace(spark, 'snapshot')}/snapshots"
    write_snapshot(spark, plan.assign(orders), plan.frame(spark), root, profile.input_source, profile.table_name, profile.profile_name)
    snap = read_snapshot(
        spark, root, profile.input_source, profile.table_name, profile.profile_name, "2024-02-14",
        schema=plan.assign(orders).schema,
    )
    return snap.drop("data_date")


STATE_COLUMNS = ["pk", "p_calculated", "p_totalprice", "p_deliveryaddress"]


def write_profile_state(spark, data_dir):
    """Daily partial aggregates of four order columns for the first quarter."""
    orders = table(spark, data_dir, "order_fact")
    plan = plan_periods(ORDER_DAYS, AS_OF)
    root = f"{new_workspace(spark, 'state')}/order_fact"
    write_state(spark, plan.assign(orders), plan.frame(spark), STATE_COLUMNS, root)
    summary, _ = read_state(spark, root)
    return summary.where(F.col("instance") != "*").drop("matches")


def _months_from_days(spark, data_dir, profile: Profile) -> DataFrame:
    """Writes the daily state of a profile for the first quarter and derives its months from it."""
    rows, column = table(spark, data_dir, profile.table_name), profile.period.column
    day_plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-04-01", column), AS_OF)
    requests = profile_requests(profile, rows.schema)
    columns = sorted({r.instance for r in requests if r.name != "Size"})
    root = f"{new_workspace(spark, 'state')}/{profile.profile_name}"
    freq_columns = sorted({r.instance for r in requests if r.is_frequency})
    write_state(spark, day_plan.assign(rows), day_plan.frame(spark), columns, root, frequency_columns=freq_columns)
    summary, freq = read_state(spark, root)
    month_plan = plan_periods(PeriodSpec("monthly", "2024-01", "2024-04", column), AS_OF)
    return metrics_from_state(spark, summary, freq, month_plan, requests)


def incremental_profile_from_state(spark, data_dir):
    """Monthly order_fact metrics rebuilt from stored daily state, without rescanning rows."""
    return _months_from_days(spark, data_dir, suite(spark, data_dir).profile("order_fact_daily"))


def monthly_rollup_from_daily_history(spark, data_dir):
    """Monthly metrics of every daily profile of the suite, each from its own daily state."""
    daily = [p for p in suite(spark, data_dir).profiles if p.period.run_type == "daily" and p.period.column]
    months = [
        _months_from_days(spark, data_dir, p).select(
            F.lit(p.profile_name).alias("profile_name"), F.lit(p.table_name).alias("table_name"), "data_date", "name", "instance", "value"
        )
        for p in daily
    ]
    return reduce(DataFrame.unionByName, months)


# ---------------------------------------------------------------- jobs


def _storage(spark, label: str) -> Storage:
    ws = new_workspace(spark, label)
    suffix = ws.rsplit("-", 1)[-1]
    return Storage.under(ws, metrics_table=f"metrics_{suffix}", results_table=f"results_{suffix}")


def _run_profile(spark, data_dir, name: str) -> DataFrame:
    s = suite(spark, data_dir)
    profile = s.profile(name)
    return run_profile(
        spark, profile, table(spark, data_dir, profile.table_name), AS_OF, RUN_TIMESTAMP, _storage(spark, "profile")
    )


def run_profile_job(spark, data_dir):
    """Daily profile order_fact_daily, written to the metrics history."""
    return _run_profile(spark, data_dir, "order_fact_daily")


def run_profile_job_monthly(spark, data_dir):
    return _run_profile(spark, data_dir, "order_fact_monthly")


def run_profile_job_yearly(spark, data_dir):
    return _run_profile(spark, data_dir, "shipment_fact_yearly")


def run_profile_job_whole_table(spark, data_dir):
    return _run_profile(spark, data_dir, "delivery_address_all")


def run_profile_job_relative(spark, data_dir):
    return _run_profile(spark, data_dir, "shipment_fact_daily")


ORDERS_WITH_COUNTRY = """
select o.pk, o.p_totalprice, a.country_code
from {orders} o left join {addresses} a on o.p_deliveryaddress = a.address_id
where o.{date_column} >= {start_date} and o.{date_column} < {end_date}
"""


def profile_custom_query(spark, data_dir):
    """Daily profile of a query's result: orders with the country they go to."""
    pairs = [("Size", "*"), ("Completeness", "country_code"), ("CountDistinct", "country_code"), ("Sum", "p_totalprice"), ("Distinctness", "pk")]
    profile = Profile(
        profile_name="orders_with_country_daily",
        description="Orders and the country of their address",
        input_source="query",
        table_name="orders_with_country",
        period=ORDER_DAYS,
        metrics=tuple(MetricSpec(*p) for p in pairs),
    )
    tables = {name: table(spark, data_dir, name) for name in ("order_fact", "delivery_address")}
    params = {"orders": "order_fact", "addresses": "delivery_address", "date_column": "createdts"}
    stored = run_query_profile(spark, profile, ORDERS_WITH_COUNTRY, params, tables, AS_OF, RUN_TIMESTAMP, _storage(spark, "query"))
    return stored.select("data_date", "name", "instance", "value")


def annotate_metrics_job(spark, data_dir):
    """Daily metrics of order_fact_daily labelled with run, period, profile and table."""
    from vigil.operators.annotate import annotate_metrics
    from vigil.plans.jobs import profile_metrics

    profile = suite(spark, data_dir).profile("order_fact_daily")
    _, metrics = profile_metrics(spark, profile, table(spark, data_dir, profile.table_name), AS_OF)
    return annotate_metrics(
        metrics, RUN_TIMESTAMP, profile.profile_name, profile.input_source, profile.table_name, profile.description
    )


def _run_check(spark, data_dir, name: str) -> DataFrame:
    s = suite(spark, data_dir)
    check = s.check(name)
    tables = data_tables(spark, data_dir)
    return run_check(
        spark,
        check,
        tables[check.table_name],
        AS_OF,
        RUN_TIMESTAMP,
        _storage(spark, "check"),
        metrics_history=table(spark, data_dir, "metric_history"),
        suite=s,
        tables=tables,
    )


def run_check_job(spark, data_dir):
    """Daily check orders_daily_check: row constraints and metric rules, stored as results."""
    return _run_check(spark, data_dir, "orders_daily_check")


def run_check_job_monthly(spark, data_dir):
    return _run_check(spark, data_dir, "shipments_monthly_check")


def run_check_job_relative(spark, data_dir):
    return _run_check(spark, data_dir, "orders_recent_check")


def run_check_job_whole_table(spark, data_dir):
    return _run_check(spark, data_dir, "address_check")


def run_suite_job(spark, data_dir):
    """Every profile, then every check, on a history that starts as metric_history."""
    storage = _storage(spark, "suite")
    upsert_metrics(spark, table(spark, data_dir, "metric_history"), storage.metrics_path)
    return run_suite(spark, suite(spark, data_dir), data_tables(spark, data_dir), AS_OF, RUN_TIMESTAMP, storage)


def validate_suite_job(spark, data_dir):
    """Spec rows that do not fit the schema of their table."""
    return validate_suite(
        table(spark, data_dir, "profile_spec"),
        table(spark, data_dir, "check_spec"),
        {name: df.schema for name, df in data_tables(spark, data_dir).items()},
    )
