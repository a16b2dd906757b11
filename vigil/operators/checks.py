"""Row constraints of a check, evaluated per period.

Each constraint is reduced to one metric (see :func:`constraint_metric`), all
metrics of a check are computed together by
:func:`vigil.operators.metrics.compute_metrics` (two scans for any number of
constraints and periods), and the verdicts are plain column expressions over
the small per-period metric table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.frames import inline_rows
from vigil.functions.labels import constraint_label
from vigil.functions.sizing import broadcast_if_bounded
from vigil.functions.predicates import compare, is_valid_number
from vigil.model import COMPARE_OPS, Check, Constraint
from vigil.operators.metrics import MetricRequest, compute_metrics, request_problem
from vigil.operators.periods import PeriodPlan

# Constraint type -> metric it is tested on.
CONSTRAINT_METRIC = {
    "isComplete": "Completeness",
    "hasCompleteness": "Completeness",
    "isUnique": "Uniqueness",
    "hasSum": "Sum",
    "hasSize": "Size",
    "hasApproxCountDistinct": "ApproxCountDistinct",
    "satisfiesCount": "ComplianceCount",
    "satisfies": "Compliance",
}

# Types that pass only at exactly 1 and take no threshold.
EXACT_ONE_TYPES = ("isComplete", "isUnique")

VERDICT_COLUMNS = [
    "check",
    "check_level",
    "check_status",
    "constraint",
    "constraint_status",
    "constraint_message",
    "data_date",
    "constraint_id",
    "observed_value",
]

_CONSTRAINT_SCHEMA = T.StructType(
    [
        T.StructField("constraint_id", T.StringType()),
        T.StructField("ctype", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def constraint_metric(c: Constraint) -> MetricRequest | None:
    """The metric a constraint is tested on; None for an unknown type."""
    name = CONSTRAINT_METRIC.get(c.ctype or "")
    if name is None:
        return None
    if name == "Size":
        return MetricRequest("Size", "*")
    if name in ("Compliance", "ComplianceCount"):
        return MetricRequest(name, c.predicate) if c.predicate else None
    return MetricRequest(name, c.column) if c.column else None


def constraint_problem(c: Constraint, schema: T.StructType) -> str | None:
    """Why a constraint cannot pass whatever the data; None when it is sound."""
    if c.ctype not in CONSTRAINT_METRIC:
        return f"unknown constraint type {c.raw_type or c.ctype!r}"
    req = constraint_metric(c)
    if req is None:
        return "no column or predicate given"
    problem = request_problem(schema, req.name, req.instance)
    if problem is None and c.ctype == "hasSum" and not isinstance(schema[c.column].dataType, T.NumericType):
        problem = f"hasSum needs a numeric column, {c.column!r} is not"
    if problem:
        return problem
    if c.ctype in ("satisfies", "satisfiesCount"):
        problem = predicate_problem(c.predicate, schema)
        if problem:
            return problem
    if c.ctype not in EXACT_ONE_TYPES:
        if c.op not in COMPARE_OPS:
            return f"unsupported operator {c.op!r}"
        if c.threshold is None:
            return "no threshold given"
    return None


def predicate_problem(predicate: str, schema: T.StructType) -> str | None:
    """Why a SQL predicate cannot be evaluated on ``schema``; None if it can.

    The predicate is parsed and analysed against an empty relation of the
    schema, on the driver, before any data is read.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        return None
    try:
        dtype = spark.createDataFrame([], schema).select(F.expr(predicate).alias("p")).schema["p"].dataType
    except Exception as exc:  # parse and analysis errors of user SQL
        first_line = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return f"predicate cannot be evaluated: {first_line}"
    if not isinstance(dtype, T.BooleanType):
        return f"predicate is {dtype.simpleString()}, not boolean"
    return None


def failing_predicates(df: DataFrame, plan: PeriodPlan, check: Check) -> dict[str, str]:
    """Constraints whose predicate raises an error on some row of the periods,
    with the first line of that error.  Reads the rows once for each predicate,
    so it is meant for finding the cause after a check has failed."""
    rows, found = plan.restrict(df), {}
    for c in check.constraints:
        if c.ctype in ("satisfies", "satisfiesCount") and constraint_problem(c, df.schema) is None:
            try:
                rows.agg(F.count_if(F.expr(c.predicate))).collect()
            except PySparkException as exc:
                found[c.key] = f"predicate cannot be evaluated: {str(exc).strip().splitlines()[0]}"
    return found


def constraint_rows(check: Check, schema: T.StructType, failing: Mapping[str, str] | None = None) -> list[tuple]:
    """One tuple per known constraint of ``check``, in ``_CONSTRAINT_SCHEMA`` order.

    Unknown constraint types are skipped; a constraint that cannot be
    evaluated, or is in ``failing``, keeps its row with a ``problem`` and will fail.
    """
    rows = []
    for c in check.constraints:
        if c.ctype not in CONSTRAINT_METRIC:
            continue
        req = constraint_metric(c)
        problem = constraint_problem(c, schema) or (failing or {}).get(c.key)
        rows.append(
            (
                c.key,
                c.ctype,
                None if problem else req.name,
                None if problem else req.instance,
                c.op,
                None if c.threshold is None else float(c.threshold),
                constraint_label(c),
                problem,
            )
        )
    return rows


def constraint_skeleton(periods: DataFrame, rows: list[tuple]) -> DataFrame:
    """Every constraint for every period, exploded from a literal array.

    Periods x constraints is fixed by configuration and small.
    """
    return periods.select("data_date", inline_rows(rows, _CONSTRAINT_SCHEMA))


def verdict_columns(observed: Column, ctype: Column, op: Column, threshold: Column, problem: Column) -> tuple[Column, Column]:
    """``(constraint_status, constraint_message)`` of one constraint row."""
    exact_one = ctype.isin(*EXACT_ONE_TYPES)
    passes = F.when(exact_one, observed == F.lit(1.0))
    for o in COMPARE_OPS:
        passes = passes.when(op == F.lit(o), compare(o, observed, threshold))
    ok = problem.isNull() & is_valid_number(observed) & F.coalesce(passes, F.lit(False))
    status = F.when(ok, F.lit("Success")).otherwise(F.lit("Failure"))
    message = (
        F.when(ok, F.lit(""))
        .when(problem.isNotNull(), problem)
        .when(observed.isNull(), F.lit("No data: the metric could not be computed for this period"))
        .when(F.isnan(observed), F.lit("Value: NaN does not meet the constraint requirement"))
        .when(exact_one, F.format_string("Value: %s does not meet the constraint requirement", observed.cast("string")))
        .otherwise(
            F.format_string(
                "Value: %s does not meet the constraint requirement %s %s",
                observed.cast("string"),
                op,
                threshold.cast("string"),
            )
        )
    )
    return status, message


def evaluate_constraints(
    spark: SparkSession,
    df: DataFrame,
    plan: PeriodPlan,
    check: Check,
    metrics: DataFrame | None = None,
    approx_rsd: float | None = None,
    failing: Mapping[str, str] | None = None,
) -> DataFrame:
    """Verdict of every constraint of ``check`` on every planned period.

    Columns: ``check, check_level, check_status, constraint,
    constraint_status, constraint_message, data_date, constraint_id,
    observed_value``.  ``check_status`` is the check's level on a period
    where any constraint failed, ``Success`` otherwise.  A NULL or NaN
    observation fails, so empty periods fail every constraint except counts
    that hold at 0.
    """
    schema = df.schema
    rows = constraint_rows(check, schema, failing)
    if not rows:
        return spark.createDataFrame([], _verdict_schema())
    requests = [MetricRequest(r[2], r[3]) for r in rows if r[7] is None]
    if metrics is None:
        kwargs = {} if approx_rsd is None else {"approx_rsd": approx_rsd}
        metrics = compute_metrics(spark, df, plan, requests, **kwargs)
    skeleton = constraint_skeleton(plan.frame(spark), rows)
    # At most one metric row per period and request: a bound fixed by the plan.
    bound = len(plan.periods) * max(1, len(requests))
    joined = skeleton.join(broadcast_if_bounded(metrics, bound), ["data_date", "name", "instance"], "left")
    observed = F.when(F.col("problem").isNull(), F.col("value"))
    status, message = verdict_columns(observed, F.col("ctype"), F.col("op"), F.col("threshold"), F.col("problem"))
    verdicts = joined.select(
        F.lit(check.check_name).alias("check"),
        F.lit(check.check_level).alias("check_level"),
        F.col("constraint"),
        status.alias("constraint_status"),
        message.alias("constraint_message"),
        F.col("data_date"),
        F.col("constraint_id"),
        observed.cast("double").alias("observed_value"),
    )
    any_failed = F.max((F.col("constraint_status") == "Failure").cast("int")).over(
        Window.partitionBy("check", "data_date")
    )
    return verdicts.withColumn(
        "check_status", F.when(any_failed == 1, F.col("check_level")).otherwise(F.lit("Success"))
    ).select(*VERDICT_COLUMNS)


def _verdict_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.DoubleType() if c == "observed_value" else T.StringType()) for c in VERDICT_COLUMNS]
    )


def failed_constraints(results: DataFrame) -> DataFrame:
    """Rows of a results table whose constraint failed."""
    return results.where(F.col("constraint_status") == "Failure")
