"""End-to-end jobs: profile a table, check a table, run a whole suite.

Each job plans its periods once, reads its input once through a range filter
that reaches the source, and runs every period in the same aggregations.
Outputs are merged into keyed histories (see :mod:`vigil.operators.history`),
so rerunning a job, or finishing one that stopped half-way, converges to one
row per key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigil.functions.dates import midnight, resolve_rule_date
from vigil.functions.sizing import broadcast_if_bounded
from vigil.model import Check, MetricRef, MetricRule, PeriodSpec, Profile, Suite
from vigil.operators.annotate import annotate_check_results, annotate_metrics, union_check_results
from vigil.operators.checks import evaluate_constraints, failing_predicates
from vigil.operators.history import (
    METRICS_HISTORY_SCHEMA,
    METRICS_PARTITIONS,
    RESULTS_HISTORY_SCHEMA,
    RESULTS_PARTITIONS,
    publish_partitions,
    upsert_metrics,
    upsert_results,
)
from vigil.operators.metric_rules import evaluate_rules
from vigil.operators.metrics import MetricRequest, compute_metrics, request_problem
from vigil.operators.periods import OWN_DATA_DATE, Period, PeriodPlan, plan_periods, with_own_names
from vigil.operators.reconcile import (
    ALERT_SUBJECT,
    export_mismatch_csv,
    mismatch_alerts,
    read_mismatch_csv,
    reconcile_by_period,
    uniqueness_alerts,
)
from vigil.operators.snapshot import (
    read_snapshot,
    read_without_placeholders,
    saved_periods,
    snapshot_path,
    write_snapshot,
    write_with_placeholders,
)
from vigil.operators.state import metrics_from_state, read_state, write_state
from vigil.sources.files import read_partitions
from vigil.sources.templates import PERIOD_START, scan_template


MISMATCH_ALERTS = (
    "check string, constraint_id string, data_date string, subject string, message string, "
    "larger_side string, first_count bigint, second_count bigint"
)
MISMATCH_ALERT_COLUMNS = [column.split(" ")[0] for column in MISMATCH_ALERTS.split(", ")]
UNIQUENESS = "uniqueness"
PROFILE_PAIRS = "profile_pairs"


@dataclass(frozen=True)
class Storage:
    """Where a job keeps its outputs.

    ``metrics_path`` and ``results_path`` are the two histories.  Snapshots,
    profile state and mismatch exports are written only when their root is
    given.  A catalog table name publishes the matching history.
    """

    metrics_path: str
    results_path: str
    snapshot_root: str | None = None
    state_root: str | None = None
    mismatch_root: str | None = None
    metrics_table: str | None = None
    results_table: str | None = None

    @classmethod
    def under(cls, root: str, metrics_table: str | None = None, results_table: str | None = None) -> "Storage":
        root = root.rstrip("/")
        return cls(
            metrics_path=f"{root}/metrics",
            results_path=f"{root}/results",
            snapshot_root=f"{root}/snapshots",
            state_root=f"{root}/state",
            mismatch_root=f"{root}/mismatch",
            metrics_table=metrics_table,
            results_table=results_table,
        )


def profile_requests(profile: Profile, schema) -> list[MetricRequest]:
    """The computable (metric, column) pairs of a profile.

    A metric listed with no column gives nothing (Size always reads ``*``);
    pairs naming a missing column, or a numeric metric on a non-numeric
    column, are left out (:func:`vigil.plans.validate.validate_suite` reports them).
    """
    out = []
    for m in profile.metrics:
        instance = "*" if m.name == "Size" else m.instance
        if instance is None:
            continue
        if request_problem(schema, m.name, instance) is None:
            out.append(MetricRequest(m.name, instance))
    return out


def state_folder(root: str, profile: Profile) -> str:
    return f"{root.rstrip('/')}/{profile.input_source}/{profile.table_name}/{profile.profile_name}"


def profile_metrics(
    spark: SparkSession,
    profile: Profile,
    source: DataFrame,
    as_of: date,
    storage: Storage | None = None,
) -> tuple[PeriodPlan, DataFrame]:
    """Plan and compute a profile's metrics; writes snapshot and state when configured.

    With a snapshot, metrics are computed from the snapshot just written (the
    source is read once).  With state, metrics are rebuilt from the state just
    written, so the costly per-value aggregation runs once.
    """
    plan = plan_periods(profile.period, as_of)
    requests = profile_requests(profile, source.schema)
    periods = plan.frame(spark)
    if storage is not None and storage.snapshot_root and profile.save_input_data:
        labelled = plan.assign(source)
        write_snapshot(
            spark, labelled, periods, storage.snapshot_root, profile.input_source, profile.table_name, profile.profile_name
        )
        snap = read_snapshot(
            spark,
            storage.snapshot_root,
            profile.input_source,
            profile.table_name,
            profile.profile_name,
            schema=labelled.schema,
            dates=[p.data_date for p in plan.periods],
        )
        labelled_rows = snap
    else:
        labelled_rows = plan.assign(source)
    if storage is not None and storage.state_root:
        columns = sorted({r.instance for r in requests if r.name != "Size"})
        # Per-value counts only for columns whose metrics need them.
        freq_columns = sorted({r.instance for r in requests if r.is_frequency})
        folder = state_folder(storage.state_root, profile)
        write_state(spark, labelled_rows, periods, columns, folder, frequency_columns=freq_columns)
        summary, freq = read_state(spark, folder, [p.data_date for p in plan.periods])
        metrics = metrics_from_state(spark, summary, freq, plan, requests, same_periods=True)
    else:
        metrics = compute_metrics(spark, labelled_rows, plan, requests, labelled=True)
    return plan, metrics


def run_profile(
    spark: SparkSession,
    profile: Profile,
    source: DataFrame,
    as_of: date,
    run_timestamp: datetime,
    storage: Storage,
) -> DataFrame:
    """Profile a table, merge the metrics into the history, publish, and
    return this run's rows as stored in the history."""
    plan, metrics = profile_metrics(spark, profile, source, as_of, storage)
    rows = annotate_metrics(
        metrics, run_timestamp, profile.profile_name, profile.input_source, profile.table_name, profile.description
    )
    # One history partition per period of this profile.
    upsert_metrics(spark, rows, storage.metrics_path, touched=profile_partitions(profile, plan))
    if storage.metrics_table:
        publish_partitions(
            spark,
            storage.metrics_table,
            storage.metrics_path,
            METRICS_HISTORY_SCHEMA,
            METRICS_PARTITIONS,
            profile_partitions(profile, plan),
        )
    return stored_profile_rows(spark, storage.metrics_path, profile, plan)


def run_query_profile(
    spark: SparkSession,
    profile: Profile,
    template: str,
    params: Mapping[str, object],
    tables: Mapping[str, DataFrame],
    as_of: date,
    run_timestamp: datetime,
    storage: Storage,
) -> DataFrame:
    """:func:`run_profile` of what a SQL template returns for each period (see
    :mod:`vigil.sources.templates`).  The results are saved first if the profile saves
    its input, so the queries run once."""
    profile = replace(profile, period=replace(profile.period, column=PERIOD_START))
    source = scan_template(spark, template, plan_periods(profile.period, as_of), params, tables)
    return run_profile(spark, profile, source, as_of, run_timestamp, storage)


def profile_partitions(profile: Profile, plan: PeriodPlan) -> list[tuple]:
    """The metrics-history partitions a profile run writes, in partition order."""
    return [(profile.input_source, profile.table_name, p.data_date, profile.profile_name) for p in plan.periods]


def check_partitions(check: Check, plan: PeriodPlan) -> list[tuple]:
    """The results-history partitions a check run writes, in partition order."""
    return [(check.input_source, check.table_name, p.data_date, check.check_name) for p in plan.periods]


def _wanted(rows: list[tuple], partitions: list[str]) -> dict[str, set]:
    return {p: {r[i] for r in rows} for i, p in enumerate(partitions)}


def stored_profile_rows(spark: SparkSession, path: str, profile: Profile, plan: PeriodPlan) -> DataFrame:
    """This profile's rows of the metrics history for the plan's periods."""
    wanted = _wanted(profile_partitions(profile, plan), METRICS_PARTITIONS)
    return read_partitions(spark, path, METRICS_HISTORY_SCHEMA, METRICS_PARTITIONS, wanted)


def check_results(
    spark: SparkSession,
    check: Check,
    source: DataFrame,
    metrics_history: DataFrame | None,
    as_of: date,
    run_timestamp: datetime,
    failing: Mapping[str, str] | None = None,
) -> tuple[PeriodPlan, DataFrame, DataFrame]:
    """``(plan, results, rule_verdicts)``: annotated rows of all constraints and
    rules.  Constraints in ``failing`` fail for the reason given there."""
    plan = plan_periods(check.period, as_of)
    verdicts = evaluate_constraints(spark, source, plan, check, failing=failing)
    if metrics_history is None:
        metrics_history = spark.createDataFrame([], METRICS_HISTORY_SCHEMA)
    rules = evaluate_rules(spark, metrics_history, plan, check.rules, as_of, check.check_name)
    stored_rules = rules.withColumn("observed_value", F.col("result_value"))
    results = annotate_check_results(
        union_check_results(verdicts, stored_rules),
        run_timestamp,
        check.input_source,
        check.table_name,
        check.description,
    )
    return plan, results, rules


def daily_profile(ref: MetricRef, suite: Suite | None) -> Profile | None:
    """The profile whose days a metric reference describes."""
    for p in suite.profiles if suite else ():
        own = (p.table_name, p.input_source, p.period.run_type) == (ref.table_name, ref.input_source, "daily")
        if own and not p.period.whole_table:
            return p
    return None


def compared_keys(
    spark: SparkSession,
    profile: Profile,
    column: str,
    table: DataFrame,
    plan: PeriodPlan,
    snapshot_root: str | None,
) -> DataFrame:
    """``data_date, key``: values of ``column`` over the periods of ``plan``, by the
    profile's own time column.

    For the periods whose input rows the profile saved, these rows are read, as
    its metrics were computed from them; what ``table`` has got since then changes
    nothing.  Other periods are read from ``table``.
    """
    own = replace(plan, spec=replace(plan.spec, column=profile.period.column))
    saved: set[str] = set()
    rows = []
    if snapshot_root:
        folder = snapshot_path(snapshot_root, profile.input_source, profile.table_name, profile.profile_name)
        saved = saved_periods(spark, folder) & {p.data_date for p in plan.periods}
        if saved:
            # A source's own data_date has another name among the saved rows.
            name = OWN_DATA_DATE if column == "data_date" else column
            schema = StructType([StructField("data_date", StringType()), StructField(name, table.schema[column].dataType)])
            found = read_without_placeholders(spark, folder, schema, sorted(saved))
            rows.append(found.select("data_date", F.col(name).alias("key")))
    left = [p for p in own.periods if p.data_date not in saved]
    if left:
        wanted = own.restrict(table)
        labelled = wanted.select(own.label(wanted).alias("data_date"), F.col(column).alias("key"))
        rows.append(labelled.where(F.col("data_date").isin(*[p.data_date for p in left])) if saved else labelled)
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def _compared_plan(check: Check, rule_date: date | None, as_of: date) -> PeriodPlan:
    """The periods whose keys a rule compares: the check's, or its fixed date."""
    if rule_date is None:
        return plan_periods(check.period, as_of)
    day = Period(rule_date.isoformat(), midnight(rule_date), midnight(rule_date + timedelta(days=1)))
    return PeriodPlan(PeriodSpec(run_type="daily", column=check.period.column), as_of, (day,))


def reconcile_periods(
    spark: SparkSession,
    first: DataFrame,
    second: DataFrame,
    plan: PeriodPlan,
    names: tuple[str, str],
    folder: str,
    alerts_folder: str,
    labels: Mapping[str, str],
) -> None:
    """Exports the keys (``data_date, key``) on one side only to ``folder``, and
    writes one alert for each period whose distinct keys differ in number.

    ``names`` describes the sides, ``labels`` are further columns of the alerts.
    Every period of ``plan`` is replaced, so a failure that is gone leaves neither.
    """
    periods = plan.frame(spark).select("data_date")
    mismatches, counts = reconcile_by_period(first, second, max_periods=len(plan.periods))
    export_mismatch_csv(mismatches, folder, ["data_date"], periods)
    alerts = mismatch_alerts(counts, *names, folder).withColumns({k: F.lit(v) for k, v in labels.items()})
    write_with_placeholders(alerts.select(*MISMATCH_ALERT_COLUMNS), periods, alerts_folder)


def reconcile_failed_comparisons(
    spark: SparkSession,
    check: Check,
    rule_verdicts: DataFrame,
    suite: Suite | None,
    tables: Mapping[str, DataFrame],
    as_of: date,
    storage: Storage,
) -> None:
    """Export keys on one side only for each failed ``=`` comparison and
    write one alert row per failing rule and date.

    Each side is the compared column over the rows of the day that the metric
    describes: those saved when it was computed, or else the given table's.  If
    there is nothing to compare for a side, the alert of a failed date says so.
    """
    for rule in equality_rules(check):
        pinned = resolve_rule_date(rule.rule_date, as_of)
        plan = _compared_plan(check, pinned, as_of)
        failed = rule_verdicts.where((F.col("constraint_id") == rule.rule_name) & (F.col("constraint_status") == "Failure"))
        failed = failed.select("data_date" if pinned is None else F.lit(pinned.isoformat()).alias("data_date")).distinct()
        # Failed dates are at most the planned periods.
        failed = broadcast_if_bounded(failed, len(plan.periods))
        labels = {"check": check.check_name, "constraint_id": rule.rule_name}
        alerts_folder = alerts_path(storage, check, rule.rule_name)

        sides, unknown = [], []
        for ref in (rule.first, rule.second):
            profile, table = daily_profile(ref, suite), tables.get(ref.table_name)
            if profile is None or table is None or ref.instance not in table.columns or plan.whole_table:
                unknown.append(f"{ref.instance} of {ref.input_source}.{ref.table_name}")
                continue
            keys = compared_keys(spark, profile, ref.instance, table, plan, storage.snapshot_root)
            sides.append(keys.join(failed, "data_date", "left_semi"))
        if unknown:
            message = f"The metrics differ, but no rows by day are known for {' and '.join(unknown)}, so keys were not compared"
            nothing = spark.createDataFrame([], MISMATCH_ALERTS)
            found = failed.withColumns({k: F.lit(v) for k, v in labels.items()} | {"subject": F.lit(ALERT_SUBJECT), "message": F.lit(message)})
            alerts = nothing.unionByName(found, allowMissingColumns=True)
            write_with_placeholders(alerts, plan.frame(spark).select("data_date"), alerts_folder)
            continue
        names = tuple(f"{r.instance} of {r.input_source}.{r.table_name}" for r in (rule.first, rule.second))
        folder = f"{storage.mismatch_root.rstrip('/')}/{check.check_name}/{rule.rule_name}"
        reconcile_periods(spark, *sides, plan, names, folder, alerts_folder, labels)


def reconcile_profiles(
    spark: SparkSession,
    first: tuple[Profile, str],
    second: tuple[Profile, str],
    tables: Mapping[str, DataFrame],
    as_of: date,
    storage: Storage,
) -> DataFrame:
    """Keys on one side only between a column of one daily profile's input and a
    column of another's, for each day of the first profile on which their distinct
    counts differ: ``data_date, key, side``.

    The rows compared are those that the profiles saved; ``tables`` stand in for
    days that were never saved.  Keys are exported and alerts written below
    ``storage.mismatch_root``, in a folder named after both profiles.
    """
    plan = plan_periods(first[0].period, as_of)
    keys, names = [], []
    for profile, column in (first, second):
        keys.append(compared_keys(spark, profile, column, tables[profile.table_name], plan, storage.snapshot_root))
        names.append(f"{column} of {profile.input_source}.{profile.table_name}")
    pair = f"{first[0].profile_name}-{second[0].profile_name}"
    folder = f"{storage.mismatch_root.rstrip('/')}/{PROFILE_PAIRS}/{pair}"
    alerts_folder = f"{storage.mismatch_root.rstrip('/')}/_alerts/{PROFILE_PAIRS}/{pair}"
    labels = {"check": PROFILE_PAIRS, "constraint_id": pair}
    reconcile_periods(spark, *keys, plan, tuple(names), folder, alerts_folder, labels)
    key = keys[0].schema["key"].dataType.simpleString()
    return read_mismatch_csv(spark, folder, key, "data_date string").select("data_date", "key", "side")


def run_check(
    spark: SparkSession,
    check: Check,
    source: DataFrame,
    as_of: date,
    run_timestamp: datetime,
    storage: Storage,
    metrics_history: DataFrame | None = None,
    suite: Suite | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Check a table: verdicts of its constraints and metric rules per period,
    merged into the results history and published; failed ``=`` comparisons
    are reconciled when the compared tables are given, and failed uniqueness
    constraints raise alert rows.  Returns this run's rows as stored.

    Metric rules read ``metrics_history`` when given, else the history at
    ``storage.metrics_path``.
    """
    if metrics_history is None:
        metrics_history = rule_history(spark, storage.metrics_path, check, as_of)
    if storage.snapshot_root and check.save_input_data:
        source = save_tested_rows(spark, check, source, as_of, storage.snapshot_root)
    plan = plan_periods(check.period, as_of)

    def store(failing: Mapping[str, str]) -> None:
        results = check_results(spark, check, source, metrics_history, as_of, run_timestamp, failing)[1]
        # One results partition per period of this check.
        upsert_results(spark, results, storage.results_path, touched=check_partitions(check, plan))

    try:
        store({})
    except PySparkException:
        # A predicate can pass analysis and still fail on a value it meets.
        failing = failing_predicates(source, plan, check)
        if not failing:
            raise
        store(failing)
    stored = stored_check_rows(spark, storage.results_path, check, plan)
    if storage.results_table:
        publish_partitions(
            spark,
            storage.results_table,
            storage.results_path,
            RESULTS_HISTORY_SCHEMA,
            RESULTS_PARTITIONS,
            check_partitions(check, plan),
        )
    if storage.mismatch_root and tables:
        rules = stored.where(F.col("constraint_id").isin(*[r.rule_name for r in check.rules]))
        reconcile_failed_comparisons(spark, check, rules, suite, tables, as_of, storage)
    if storage.mismatch_root:
        repeated = uniqueness_alerts(stored)
        write_with_placeholders(repeated, plan.frame(spark).select("data_date"), alerts_path(storage, check, UNIQUENESS))
    return stored


def save_tested_rows(spark: SparkSession, check: Check, source: DataFrame, as_of: date, root: str) -> DataFrame:
    """Saves the rows of the check's periods and returns the saved ones, so that
    the verdicts are about exactly these."""
    plan = plan_periods(check.period, as_of)
    labelled = plan.assign(source)
    names = (root, check.input_source, check.table_name, check.check_name)
    write_snapshot(spark, labelled, plan.frame(spark), *names)
    saved = read_snapshot(spark, *names, schema=labelled.schema, dates=[p.data_date for p in plan.periods])
    return with_own_names(saved).select(source.columns)


def rule_history(spark: SparkSession, path: str, check: Check, as_of: date) -> DataFrame:
    """The part of the metrics history the check's rules can read: their
    sources and tables, on the check's period dates and pinned dates."""
    plan = plan_periods(check.period, as_of)
    refs = [x for r in check.rules for x in (r.first, r.second)]
    dates = {p.data_date for p in plan.periods}
    for r in check.rules:
        pinned = resolve_rule_date(r.rule_date, as_of)
        if pinned is not None:
            dates.add(pinned.isoformat())
    wanted = {
        "input_source": {x.input_source for x in refs},
        "table_name": {x.table_name for x in refs},
        "data_date": dates,
    }
    return read_partitions(spark, path, METRICS_HISTORY_SCHEMA, METRICS_PARTITIONS, wanted)


def stored_check_rows(spark: SparkSession, path: str, check: Check, plan: PeriodPlan) -> DataFrame:
    """This check's rows of the results history for the plan's periods."""
    wanted = _wanted(check_partitions(check, plan), RESULTS_PARTITIONS)
    return read_partitions(spark, path, RESULTS_HISTORY_SCHEMA, RESULTS_PARTITIONS, wanted)


def run_suite(
    spark: SparkSession,
    suite: Suite,
    tables: Mapping[str, DataFrame],
    as_of: date,
    run_timestamp: datetime,
    storage: Storage,
) -> DataFrame:
    """Every profile, then every check, on one history: rules of the checks
    see the metrics this run wrote.  Returns all result rows of the checks."""
    for profile in suite.profiles:
        run_profile(spark, profile, tables[profile.table_name], as_of, run_timestamp, storage)
    out = None
    for check in suite.checks:
        rows = run_check(
            spark,
            check,
            tables[check.table_name],
            as_of,
            run_timestamp,
            storage,
            metrics_history=rule_history(spark, storage.metrics_path, check, as_of),
            suite=suite,
            tables=tables,
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return spark.createDataFrame([], RESULTS_HISTORY_SCHEMA)
    return out


def equality_rules(check: Check) -> list[MetricRule]:
    return [r for r in check.rules if r.kind == "compare" and r.compare_sign == "="]


def alerts_path(storage: Storage, check: Check, source: str) -> str:
    """Folder of the alerts by date that one rule, or the uniqueness constraints,
    of a check raised."""
    return f"{storage.mismatch_root.rstrip('/')}/_alerts/{check.check_name}/{source}"


def read_mismatch_alerts(spark: SparkSession, storage: Storage, check: Check) -> DataFrame:
    """Alerts that are still standing after the latest run of each period."""
    found = spark.createDataFrame([], MISMATCH_ALERTS)
    for rule in equality_rules(check):
        found = found.unionByName(read_without_placeholders(spark, alerts_path(storage, check, rule.rule_name), found.schema))
    return found
