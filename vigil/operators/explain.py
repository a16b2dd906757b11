"""Where the violations of a failed constraint gather."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sizing import broadcast_if_bounded
from vigil.model import Check
from vigil.operators.periods import PeriodPlan
from vigil.operators.quarantine import with_violations
from vigil.workspace import kept

# Stands for the values of a column that hold too few violations to be reported.
RARE = ""


def explain_failures(
    df: DataFrame,
    plan: PeriodPlan,
    check: Check,
    verdicts: DataFrame,
    columns: list[str],
    least_percent: int = 1,
    lift: str = "1.5",
) -> DataFrame:
    """Values of ``columns``, alone or combined, among which violations are frequent:
    ``constraint_id, conditions, matched, violations``.

    Each constraint is looked at on the periods that it fails in ``verdicts``.  A combination is
    reported if it holds at least ``least_percent`` of the violating rows, if their share in
    it is at least ``lift`` times their share among all rows, and if no part of it is reported.

    A value with too few violations cannot be part of a reported combination, so all such
    values become one before rows are counted by their values.  At most ``100 / least_percent``
    values of a column are left for each constraint, so neither the search nor the memory for
    its counts grows with the number of different values.
    """
    failed = kept(verdicts.where("constraint_status = 'Failure'").select("data_date", "constraint_id").distinct())
    failed = broadcast_if_bounded(failed, len(plan.periods) * len(check.constraints))
    marked = with_violations(df, plan, check).join(failed, "data_date", "left_semi")
    marked = kept(marked.select("data_date", "violated", *[_condition(c).alias(c) for c in columns]))
    violating = F.array_contains("violated", F.col("constraint_id"))
    looked_at = marked.join(failed, "data_date").select("constraint_id", violating.alias("violates"), *columns)
    counts = [F.count("*").alias("matched"), F.count_if("violates").alias("violations")]

    totals = looked_at.groupBy("constraint_id").agg(F.count("*").alias("all_rows"), F.count_if("violates").alias("all_violations"))
    totals = kept(totals.where("all_violations > 0"))
    totals = broadcast_if_bounded(totals, len(check.constraints))
    enough = F.col("violations") * 100 >= F.col("all_violations") * least_percent
    values = looked_at.where("violates").select("constraint_id", F.explode(F.array(*columns)).alias("value"))
    values = values.groupBy("constraint_id", "value").agg(F.count("*").alias("violations"))
    frequent = values.join(totals, "constraint_id").where(enough).groupBy("constraint_id").agg(F.collect_list("value").alias("frequent"))
    frequent = broadcast_if_bounded(frequent, len(check.constraints))

    def merged(c):
        return F.when(F.array_contains("frequent", F.col(c)), F.col(c)).otherwise(RARE).alias(c)

    sums = [F.sum("matched").alias("matched"), F.sum("violations").alias("violations")]
    small = looked_at.join(frequent, "constraint_id").select("constraint_id", "violates", *[merged(c) for c in columns])
    small = small.groupBy("constraint_id", *columns).agg(*counts)
    # Every combination of the columns; a column that is left out is null.
    combined = small.cube("constraint_id", *columns).agg(*sums).where("constraint_id is not null")
    conditions = F.array_sort(F.array_compact(F.array(*columns)))
    combined = combined.select("constraint_id", conditions.alias("conditions"), "matched", "violations")
    combined = combined.where((F.size("conditions") > 0) & ~F.array_contains("conditions", RARE))

    def exact(name):
        return F.col(name).cast("decimal(18,0)")

    gathers = exact("violations") * exact("all_rows") >= exact("all_violations") * exact("matched") * F.lit(Decimal(lift))
    found = kept(combined.join(totals, "constraint_id").where(enough & gathers & (F.col("violations") > 0)))
    parts = found.where(F.size("conditions") > 1).select("constraint_id", "conditions", F.explode(_proper_parts("conditions")).alias("part"))
    smaller = found.select("constraint_id", F.col("conditions").alias("part"))
    wider = parts.join(smaller, ["constraint_id", "part"]).select("constraint_id", "conditions")
    return found.join(wider, ["constraint_id", "conditions"], "left_anti").select("constraint_id", "conditions", "matched", "violations")


def _condition(column: str):
    value = F.col(column).cast("string")
    return F.when(value.isNull(), f"{column} is NULL").otherwise(F.concat(F.lit(f"{column}="), value))


def _proper_parts(column: str):
    """All parts of an array but the empty one and the whole, in its order."""
    masks = F.sequence(F.lit(1), F.expr(f"shiftleft(1, size({column})) - 2"))
    return F.transform(masks, lambda mask: F.filter(column, lambda _, n: F.call_function("getbit", mask, n) == 1))
