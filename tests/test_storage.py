"""Histories, snapshots, state, templates and suite loading."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vigil.model import PeriodSpec
from vigil.operators.history import (
    METRICS_HISTORY_SCHEMA,
    current_rows,
    publish_partitions,
    read_metrics_history,
    upsert_metrics,
    METRICS_KEY,
    METRICS_PARTITIONS,
)
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import plan_periods
from vigil.operators.snapshot import read_snapshot, read_without_placeholders, write_snapshot, write_with_placeholders
from vigil.operators.state import metrics_from_state, read_state, write_state
from vigil.plans.folder_jobs import read_metrics_catalog, read_metrics_path
from vigil.plans.suite import suite_from_dict
from vigil.sources import files
from vigil.sources.files import by_partition, read_partitioned
from vigil.sources.jdbc import fill_template
from vigil.workspace import new_workspace


def metric_rows(spark, rows):
    return spark.createDataFrame(
        [(inst, "Size", v, ts, day, "p", "local", "t", "d") for inst, day, v, ts in rows], METRICS_HISTORY_SCHEMA
    )


def test_upsert_replaces_only_its_own_keys(spark):
    path = f"{new_workspace(spark, 'test')}/metrics"
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 1.0, t1), ("b", "2024-01-01", 2.0, t1), ("a", "2024-01-02", 3.0, t1)]), path)
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 9.0, t2)]), path)
    got = {(r.instance, r.data_date): r.value for r in read_metrics_history(spark, path).collect()}
    assert got == {("a", "2024-01-01"): 9.0, ("b", "2024-01-01"): 2.0, ("a", "2024-01-02"): 3.0}
    # An older version never replaces a newer one; a rerun changes nothing.
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 5.0, t1)]), path)
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 9.0, t2)]), path)
    again = {(r.instance, r.data_date): r.value for r in read_metrics_history(spark, path).collect()}
    assert again == got


def test_upsert_with_known_partitions_leaves_other_partitions_untouched(spark):
    import glob
    import os

    path = f"{new_workspace(spark, 'test')}/metrics"
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 1.0, t1), ("a", "2024-01-02", 2.0, t1)]), path)
    local = path.replace("file:", "")
    other = sorted(glob.glob(f"{local}/*/*/data_date=2024-01-02/*/*.parquet"))
    assert other
    before = {f: os.stat(f).st_mtime_ns for f in other}
    upsert_metrics(
        spark,
        metric_rows(spark, [("a", "2024-01-01", 9.0, t2)]),
        path,
        touched=[("local", "t", "2024-01-01", "p")],
    )
    assert {f: os.stat(f).st_mtime_ns for f in other if os.path.exists(f)} == before
    got = {(r.instance, r.data_date): r.value for r in read_metrics_history(spark, path).collect()}
    assert got == {("a", "2024-01-01"): 9.0, ("a", "2024-01-02"): 2.0}


def test_upsert_keeps_nan_and_null_values(spark):
    path = f"{new_workspace(spark, 'test')}/metrics"
    t = datetime(2024, 1, 1)
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", float("nan"), t), ("b", "2024-01-01", None, t)]), path)
    got = {r.instance: r.value for r in read_metrics_history(spark, path).collect()}
    assert math.isnan(got["a"]) and got["b"] is None


def test_history_reads_dates_as_text_and_missing_folder_as_empty(spark):
    path = f"{new_workspace(spark, 'test')}/metrics"
    assert read_metrics_history(spark, path).count() == 0
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 1.0, datetime(2024, 1, 1))]), path)
    df = read_partitioned(spark, path, METRICS_HISTORY_SCHEMA)
    assert df.schema["data_date"].dataType.simpleString() == "string"
    assert df.columns == METRICS_HISTORY_SCHEMA.fieldNames()


def test_current_rows_collapses_repeats(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    df = metric_rows(spark, [("a", "2024-01-01", 1.0, t1), ("a", "2024-01-01", 2.0, t2), ("a", "2024-01-01", 2.0, t2)])
    rows = current_rows(df, METRICS_KEY).collect()
    assert [r.value for r in rows] == [2.0]


def test_publish_is_repeatable(spark):
    ws = new_workspace(spark, "test")
    path = f"{ws}/metrics"
    upsert_metrics(spark, metric_rows(spark, [("a", "2024-01-01", 1.0, datetime(2024, 1, 1))]), path)
    name = "pub_" + ws.rsplit("-", 1)[-1]
    for _ in range(2):
        publish_partitions(spark, name, path, METRICS_HISTORY_SCHEMA, METRICS_PARTITIONS, read_metrics_history(spark, path))
    assert spark.table(name).count() == 1


ORDERS = [
    (1, datetime(2024, 3, 1, 1)),
    (2, datetime(2024, 3, 1, 2)),
    (3, datetime(2024, 3, 2, 1)),
    (3, datetime(2024, 3, 2, 1)),
    (None, datetime(2024, 3, 3, 1)),
    (4, None),
]


def test_snapshot_rerun_with_nothing_replaces_the_period(spark):
    df = spark.createDataFrame(ORDERS, "pk bigint, createdts timestamp_ntz")
    root = f"{new_workspace(spark, 'test')}/snap"
    plan = plan_periods(PeriodSpec("daily", "2024-03-01", "2024-03-04", "createdts"), date(2024, 3, 15))
    write_snapshot(spark, plan.assign(df), plan.frame(spark), root, "local", "orders", "p")
    day = plan_periods(PeriodSpec("daily", "2024-03-02", "2024-03-03", "createdts"), date(2024, 3, 15))
    write_snapshot(spark, day.assign(df.limit(0)), day.frame(spark), root, "local", "orders", "p")
    got = read_snapshot(spark, root, "local", "orders", "p", schema=plan.assign(df).schema)
    assert sorted((r.pk, r.data_date) for r in got.collect() if r.pk is not None) == [(1, "2024-03-01"), (2, "2024-03-01")]
    assert got.where(F.col("data_date") == "2024-03-03").count() == 1
    assert read_snapshot(spark, root, "local", "orders", "p", "2024-03-02", schema=plan.assign(df).schema).count() == 0


def test_monthly_metrics_from_daily_state_equal_a_direct_profile(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/order_fact.parquet")
    days = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-04-01", "createdts"), date(2024, 3, 15))
    months = plan_periods(PeriodSpec("monthly", "2024-01", "2024-04", "createdts"), date(2024, 3, 15))
    reqs = [MetricRequest(n, c) for n in ("Completeness", "CountDistinct", "Uniqueness", "Distinctness") for c in ("pk", "customer_id")]
    reqs += [MetricRequest(n, "p_totalprice") for n in ("Minimum", "Maximum", "Mean", "Sum")]
    reqs += [MetricRequest("Size", "*"), MetricRequest("Compliance", "p_totalprice > 5000")]
    root = f"{new_workspace(spark, 'test')}/state"
    write_state(spark, days.assign(orders), days.frame(spark), ["pk", "customer_id", "p_totalprice"], root,
                predicates=["p_totalprice > 5000"], frequency_columns=["pk", "customer_id"])
    summary, freq = read_state(spark, root)
    rolled = {(r.data_date, r.name, r.instance): r.value for r in metrics_from_state(spark, summary, freq, months, reqs).collect()}
    direct = {(r.data_date, r.name, r.instance): r.value for r in compute_metrics(spark, orders, months, reqs).collect()}
    assert rolled.keys() == direct.keys()
    for k, v in direct.items():
        w = rolled[k]
        if v is None or w is None:
            assert v is None and w is None, k
        elif math.isnan(v):
            assert math.isnan(w), k
        else:
            assert math.isclose(v, w, rel_tol=1e-9), (k, v, w)


def test_read_partitions_reads_only_what_is_asked(spark):
    from pyspark.sql import types as T

    from vigil.sources.files import read_partitions

    schema = T.StructType(
        [T.StructField("v", T.LongType()), T.StructField("src", T.StringType()), T.StructField("day", T.StringType())]
    )
    rows = [(1, "a", "2024-01-01"), (2, "a", "2024-01-02"), (3, "b", "2024-01-01"), (4, "odd name/x", "2024-01-01")]
    path = f"{new_workspace(spark, 'test')}/parts"
    spark.createDataFrame(rows, schema).write.partitionBy("src", "day").parquet(path)

    def values(wanted):
        return sorted(r.v for r in read_partitions(spark, path, schema, ["src", "day"], wanted).collect())

    assert values({"src": {"a"}, "day": {"2024-01-01", "2024-01-02"}}) == [1, 2]
    assert values({"day": {"2024-01-01"}}) == [1, 3, 4]
    assert values({"src": {"c"}}) == []
    # A value that folder names escape is still found (through a full read).
    assert values({"src": {"odd name/x"}}) == [4]
    assert read_partitions(spark, f"{path}-missing", schema, ["src", "day"], {"src": {"a"}}).count() == 0


def test_fill_template():
    sql = fill_template(
        "select * from {schema}.{table} where {col} >= {start_date} and {col} < {end_date}",
        {"schema": "s", "table": "t", "col": "createdts", "start_date": "ignored"},
        datetime(2024, 2, 1),
        datetime(2024, 3, 1),
    )
    assert sql == "select * from s.t where createdts >= '2024-02-01 00:00:00' and createdts < '2024-03-01 00:00:00'"
    with pytest.raises(ValueError):
        fill_template("select {missing}", {})


def test_suite_from_dict():
    document = [
        {
            "metrics_config": {
                "profiles": {
                    "p1": {
                        "profile_name": "p",
                        "start_date": "None",
                        "end_date": "None",
                        "run_type": "daily",
                        "filter_column_name": "createdts",
                        "other_params": {"save_input_data": "yes"},
                        "description": "d",
                        "input_data_params": {"table_name": "orders", "source_type": "LOCAL"},
                        "profile_setup_current": {"Completeness": [], "CountDistinct": ["pk"], "Sum": ["pk"]},
                    }
                },
                "checks": {
                    "c1": {
                        "check_name": "c",
                        "check_level": "Error",
                        "start_date": "current_date_minus_1",
                        "end_date": "None",
                        "run_type": "daily",
                        "filter_column_name": "createdts",
                        "description": "d",
                        "input_data_params": {"table_name": "orders", "source_type": "local"},
                        "check_params": {
                            "isComplete": ["pk", "p_calculated"],
                            "satisfiescount": [{"p_totalprice>5000": {">": 200, "description": "big"}}],
                            "checkMetrics": [
                                {
                                    "isCompare_1": {
                                        "compare_sign": "=",
                                        "firstValParams": {"inputSource": "local", "tableName": "orders", "name": "CountDistinct", "instance": "pk"},
                                        "secondValParams": {"inputSource": "local", "tableName": "orders", "name": "CountDistinct", "instance": "a"},
                                        "data_date": "CURRENT_DATE_MINUS_1",
                                    }
                                }
                            ],
                        },
                    }
                },
            }
        }
    ]
    suite = suite_from_dict(document)
    p = suite.profile("p")
    assert p.input_source == "local" and p.save_input_data
    assert [(m.name, m.instance) for m in p.metrics] == [("CountDistinct", "pk"), ("Sum", "pk")]
    c = suite.check("c")
    assert c.check_level == "Error"
    assert [k.ctype for k in c.constraints] == ["isComplete", "isComplete", "satisfiesCount"]
    assert c.constraints[2].predicate == "p_totalprice>5000" and c.constraints[2].threshold == 200
    assert c.rules[0].kind == "compare" and c.rules[0].rule_date == "CURRENT_DATE_MINUS_1"


@pytest.mark.parametrize("read", [read_metrics_path, read_metrics_catalog])
def test_a_stored_history_has_one_file_for_each_partition(spark, read):
    """However many tasks read the table that it comes from."""
    days = [f"2024-01-{day:02d}" for day in range(1, 7)]
    rows = metric_rows(spark, [(f"c{i}", day, float(i), datetime(2024, 2, 1)) for i in range(20) for day in days])
    folder = new_workspace(spark, "test")
    rows.repartition(5).write.parquet(f"{folder}/metric_history.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each file
    try:
        found = read(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(found.inputFiles()) == len(days)
    assert sorted(found.collect()) == sorted(rows.collect())


def test_a_large_partition_is_shared_out(spark, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_WRITER", 10)
    rows = spark.range(100).select("id", F.when(F.col("id") < 90, "large").otherwise("small").alias("part"))
    dealt = by_partition(rows, ["part"])
    assert "REBALANCE" in dealt._jdf.queryExecution().executedPlan().toString().upper()
    assert sorted(dealt.collect()) == sorted(rows.collect())


def test_folders_of_many_small_partitions_are_listed_by_one_job(spark):
    path = f"{new_workspace(spark, 'test')}/metrics"
    days = spark.range(9 * 33).selectExpr("id % 9 as table_name", "id div 9 as data_date", "id")
    days.repartition(4, "table_name").write.partitionBy("table_name", "data_date").parquet(path)
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(threshold)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        rows = read_partitioned(spark, path, days.schema)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert spark.conf.get(threshold) == before
    assert rows.count() == 9 * 33


def test_a_large_period_read_by_one_task_is_written_by_several(spark):
    path = f"{new_workspace(spark, 'test')}/saved"
    rows = spark.range(0, 50_000, 1, 1).select("id", F.lit("2024-01-01").alias("data_date"))
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "16k")
    try:
        write_with_placeholders(rows, rows.select("data_date").limit(1), path)
    finally:
        for size in sizes:
            spark.conf.unset(size)
    saved = read_without_placeholders(spark, path, rows.schema)
    assert len(saved.inputFiles()) > 1
    assert saved.count() == saved.distinct().count() == 50_000
