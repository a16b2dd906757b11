"""Daily state kept current from a stream."""

from datetime import date, datetime

from vigil.model import PeriodSpec
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import plan_periods
from vigil.streaming.daily_state import current_frequencies, start_daily_state_stream, stream_metrics

SCHEMA = "pk bigint, created timestamp_ntz"


def test_values_of_all_batches_count_without_running_state(spark, tmp_path):
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-04-01", "created"), date(2024, 4, 1))
    first, last = datetime(2024, 1, 1, 8), datetime(2024, 3, 30, 8)
    # The last batch brings a value again and a new one, long after their day.
    batches = [[(1, first), (1, first), (2, first), (None, first)], [(7, last), (7, None)], [(2, first), (3, first), (7, last)]]
    requests = [MetricRequest(n, "pk") for n in ("CountDistinct", "Uniqueness", "Completeness", "Sum")] + [MetricRequest("Size", "*")]
    landing, state, checkpoints = (f"{tmp_path}/{n}" for n in ("landing", "state", "checkpoints"))
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        found = stream_metrics(spark, stream, plan, requests, state, checkpoints)
    expected = compute_metrics(spark, spark.createDataFrame(sum(batches, []), SCHEMA), plan, requests)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))

    spark.createDataFrame([(8, last)], SCHEMA).write.mode("append").parquet(landing)
    running = start_daily_state_stream(spark, stream, plan, ["pk"], ["pk"], [], state, checkpoints)
    running.await_termination()
    assert running.frequency.lastProgress["stateOperators"] == []


def test_value_counts_read_only_their_columns(spark, tmp_path, capsys):
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-04-01", "created"), date(2024, 4, 1))
    landing, state, checkpoints = (f"{tmp_path}/{n}" for n in ("landing", "state", "checkpoints"))
    first = datetime(2024, 1, 1, 8)
    rows = [(1, first, "a", "x"), (1, first, "b", None), (None, first, None, "x"), (2, None, "c", "x")]
    schema = f"{SCHEMA}, note string, data_date string"
    spark.createDataFrame(rows, schema).write.parquet(landing)
    stream = spark.readStream.schema(schema).parquet(landing)
    running = start_daily_state_stream(spark, stream, plan, ["note"], ["pk", "data_date"], [], state, checkpoints)
    running.await_termination()
    running.frequency.explain()
    assert "ReadSchema: struct<pk:bigint,created:timestamp_ntz,data_date:string>" in capsys.readouterr().out
    found = [(r.data_date, r.instance, r.v_long, r.v_text, r["count"]) for r in current_frequencies(spark, state).collect()]
    assert sorted(found, key=str) == [("2024-01-01", "data_date", None, "x", 2), ("2024-01-01", "pk", 1, None, 2)]


def test_running_state_has_parts_for_its_days(spark, tmp_path):
    plan = plan_periods(PeriodSpec("daily", "2024-01-01", "2024-01-20", "created"), date(2024, 4, 1))
    landing, state, checkpoints = (f"{tmp_path}/{n}" for n in ("landing", "state", "checkpoints"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.createDataFrame([(1, datetime(2024, 1, d, 8)) for d in range(1, 25)], SCHEMA).write.parquet(landing)
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    running = start_daily_state_stream(spark, stream, plan, ["pk"], [], [], state, checkpoints)
    running.await_termination()
    kept = running.summary.lastProgress["stateOperators"][0]
    assert (kept["numShufflePartitions"], kept["numRowsTotal"]) == (2, 19)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
