"""Check a suite's spec rows against the schemas of their tables before any job runs.

The spec tables are joined with a small table of the known columns
(``table_name, column, is_numeric``), so validation is one Spark job however
many spec rows there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.frames import literal_frame
from vigil.functions.sizing import broadcast_if_bounded
from vigil.model import COMPARE_OPS, CONSTRAINT_TYPES, NUMERIC_METRICS, PROFILE_METRICS, RUN_TYPES

COLUMN_TYPES = ("iscomplete", "isunique", "hassum", "hascompleteness", "hasapproxcountdistinct")
THRESHOLD_TYPES = ("hassum", "hascompleteness", "hassize", "hasapproxcountdistinct", "satisfiescount", "satisfies")


def known_columns(spark, schemas: Mapping[str, T.StructType]) -> DataFrame:
    rows = [
        (table, f.name, isinstance(f.dataType, T.NumericType))
        for table, schema in schemas.items()
        for f in schema.fields
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column", T.StringType()),
            T.StructField("is_numeric", T.BooleanType()),
        ]
    )
    return literal_frame(spark, rows, schema)


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """Semicolon-joined text of every reason whose condition holds; NULL if none."""
    parts = [F.when(cond, F.lit(text)) for cond, text in pairs]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != "", joined)


def validate_profiles(profile_spec: DataFrame, columns: DataFrame, tables: list[str], n_columns: int) -> DataFrame:
    cols = columns.select("table_name", F.col("column").alias("instance"), "is_numeric")
    j = profile_spec.join(broadcast_if_bounded(cols, n_columns), ["table_name", "instance"], "left")
    metric, instance = F.col("metric"), F.col("instance")
    has_col = instance.isNotNull() & (metric != "Size")
    reason = _reasons(
        (~F.col("table_name").isin(*tables), "table not found"),
        (~metric.isin(*PROFILE_METRICS), "unknown metric"),
        (has_col & F.col("is_numeric").isNull() & F.col("table_name").isin(*tables), "column not found in table"),
        (has_col & metric.isin(*NUMERIC_METRICS) & (F.col("is_numeric") == F.lit(False)), "numeric metric on a non-numeric column"),
        (~F.coalesce(F.col("run_type"), F.lit("")).isin(*RUN_TYPES), "run_type must be daily, monthly or yearly"),
    )
    return j.select(
        F.lit("profile_spec").alias("source"),
        F.concat_ws(":", "profile_name", "metric", F.coalesce(instance, F.lit(""))).alias("spec_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def validate_checks(check_spec: DataFrame, columns: DataFrame, tables: list[str], n_columns: int) -> DataFrame:
    cols = columns.select("table_name", F.col("column").alias("column_name"), "is_numeric")
    j = check_spec.join(broadcast_if_bounded(cols, n_columns), ["table_name", "column_name"], "left")
    ctype = F.lower(F.trim(F.col("constraint_type")))
    uses_col = ctype.isin(*COLUMN_TYPES)
    reason = _reasons(
        (~F.col("table_name").isin(*tables), "table not found"),
        (~ctype.isin(*CONSTRAINT_TYPES.keys()) | ctype.isNull(), "unknown constraint type"),
        (uses_col & F.col("is_numeric").isNull() & F.col("table_name").isin(*tables), "column not found in table"),
        ((ctype == "hassum") & (F.col("is_numeric") == F.lit(False)), "hasSum on a non-numeric column"),
        (ctype.isin("satisfies", "satisfiescount") & F.col("predicate").isNull(), "no predicate given"),
        (ctype.isin(*THRESHOLD_TYPES) & ~F.coalesce(F.col("op"), F.lit("")).isin(*COMPARE_OPS), "operator must be one of >, <, >=, <=, ="),
        (~F.coalesce(F.col("run_type"), F.lit("")).isin(*RUN_TYPES), "run_type must be daily, monthly or yearly"),
    )
    return j.select(
        F.lit("check_spec").alias("source"),
        F.col("constraint_key").alias("spec_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def validate_suite(
    profile_spec: DataFrame | None,
    check_spec: DataFrame | None,
    schemas: Mapping[str, T.StructType],
) -> DataFrame:
    """One row ``source, spec_key, reason`` per invalid spec row; valid rows give nothing."""
    spark = (profile_spec if profile_spec is not None else check_spec).sparkSession
    columns = known_columns(spark, schemas)
    n_columns = sum(len(s.fields) for s in schemas.values())
    tables = sorted(schemas)
    parts = []
    if profile_spec is not None:
        parts.append(validate_profiles(profile_spec, columns, tables, n_columns))
    if check_spec is not None:
        parts.append(validate_checks(check_spec, columns, tables, n_columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Repeated spec rows report once.
    return out.distinct()
