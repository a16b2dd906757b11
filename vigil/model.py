"""Configuration model of a data-quality suite.

A suite is configuration, not data: a handful of profiles, checks and metric
rules that tell the engine which aggregates to build.  These dataclasses are
what the jobs in :mod:`vigil.plans` consume.  They can be built from Python,
from a dict shaped like a YAML suite document, or from the three flattened
spec tables (see :mod:`vigil.plans.suite`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Metric names a profile may request, exactly as written in a suite.
PROFILE_METRICS = (
    "Completeness",
    "CountDistinct",
    "Maximum",
    "Minimum",
    "Mean",
    "Uniqueness",
    "Distinctness",
    "Sum",
    "Size",
)

# Metrics that need a numeric column.
NUMERIC_METRICS = ("Minimum", "Maximum", "Mean", "Sum")

# Metrics computed from the per-value frequency table of a column.
FREQUENCY_METRICS = ("CountDistinct", "Uniqueness", "Distinctness")

# Extra metrics that only constraints reach.
CONSTRAINT_METRICS = ("ApproxCountDistinct", "Compliance", "ComplianceCount")

# Constraint types, keyed by their lower-cased spelling.
CONSTRAINT_TYPES = {
    "iscomplete": "isComplete",
    "isunique": "isUnique",
    "hassum": "hasSum",
    "hascompleteness": "hasCompleteness",
    "hassize": "hasSize",
    "hasapproxcountdistinct": "hasApproxCountDistinct",
    "satisfiescount": "satisfiesCount",
    "satisfies": "satisfies",
}

# Comparison operators a threshold or rule may use.
COMPARE_OPS = (">", "<", ">=", "<=", "=")

RUN_TYPES = ("daily", "monthly", "yearly")


@dataclass(frozen=True)
class PeriodSpec:
    """How a job splits its input into periods.

    ``column`` is the time column; an empty or missing column means the whole
    table forms one period labelled with the as-of date.  ``start`` and
    ``end`` are tokens: ``yyyy-MM-dd``, ``yyyy-MM``, ``yyyy``, ``None``,
    ``current_date`` or ``current_date_minus_N``.
    """

    run_type: str = "daily"
    start: str | None = None
    end: str | None = None
    column: str | None = None

    @property
    def whole_table(self) -> bool:
        return not self.column


@dataclass(frozen=True)
class MetricSpec:
    name: str
    instance: str | None


@dataclass(frozen=True)
class Profile:
    profile_name: str
    description: str
    input_source: str
    table_name: str
    period: PeriodSpec
    metrics: tuple[MetricSpec, ...]
    save_input_data: bool = True


@dataclass(frozen=True)
class Constraint:
    """One row constraint of a check.

    ``ctype`` is the canonical constraint type (see ``CONSTRAINT_TYPES``);
    ``raw_type`` keeps the spelling of the suite for error reports.
    """

    key: str
    ctype: str | None
    column: str | None = None
    predicate: str | None = None
    op: str | None = None
    threshold: float | None = None
    description: str | None = None
    raw_type: str | None = None


@dataclass(frozen=True)
class MetricRef:
    input_source: str
    table_name: str
    name: str
    instance: str


@dataclass(frozen=True)
class MetricRule:
    """A rule on stored metrics: a ratio or a comparison of two metrics."""

    rule_name: str
    check_name: str
    compare_sign: str
    first: MetricRef
    second: MetricRef
    compare_value: float | None = None
    rule_date: str | None = None

    @property
    def kind(self) -> str | None:
        lowered = self.rule_name.lower()
        if "hasratio" in lowered:
            return "ratio"
        if "iscompare" in lowered:
            return "compare"
        return None


@dataclass(frozen=True)
class Check:
    check_name: str
    level: str
    description: str
    input_source: str
    table_name: str
    period: PeriodSpec
    constraints: tuple[Constraint, ...]
    rules: tuple[MetricRule, ...] = field(default_factory=tuple)
    save_input_data: bool = False

    @property
    def check_level(self) -> str:
        """``Error`` when the configured level is ``error`` in any case."""
        return "Error" if (self.level or "").strip().lower() == "error" else "Warning"


@dataclass(frozen=True)
class Suite:
    profiles: tuple[Profile, ...]
    checks: tuple[Check, ...]

    def profile(self, name: str) -> Profile:
        for p in self.profiles:
            if p.profile_name == name:
                return p
        raise KeyError(f"no profile named {name!r}")

    def check(self, name: str) -> Check:
        for c in self.checks:
            if c.check_name == name:
                return c
        raise KeyError(f"no check named {name!r}")
