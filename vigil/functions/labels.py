"""Human-readable labels of constraints and metric rules.

Labels follow the ``<Metric>Constraint(<Metric>(<instance>,None))`` pattern
used by results histories, so new rows read like the stored ones.
"""

from __future__ import annotations

from vigil.model import Constraint, MetricRule

# Constraint type -> the metric named in its label.
_LABEL_METRIC = {
    "isComplete": "Completeness",
    "hasCompleteness": "Completeness",
    "isUnique": "Uniqueness",
    "hasSum": "Sum",
    "hasSize": "Size",
    "hasApproxCountDistinct": "ApproxCountDistinct",
    "satisfiesCount": "ComplianceCount",
    "satisfies": "Compliance",
}


def constraint_label(c: Constraint) -> str:
    metric = _LABEL_METRIC.get(c.ctype or "", c.raw_type or str(c.ctype))
    if c.ctype == "hasSize":
        return "SizeConstraint(Size(None))"
    if c.ctype == "isUnique":
        return f"UniquenessConstraint(Uniqueness(List({c.column}),None))"
    if c.ctype in ("satisfies", "satisfiesCount"):
        desc = c.description or c.predicate
        return f"{metric}Constraint({metric}({desc},{c.predicate},None))"
    return f"{metric}Constraint({metric}({c.column},None))"


def rule_label(rule: MetricRule) -> str:
    first = f"{rule.first.name}:{rule.first.instance}"
    second = f"{rule.second.name}:{rule.second.instance}"
    if rule.kind == "ratio":
        return f"RatioConstraint(Ratio({first},{second},None))"
    return f"IsCompareConstraint(Compare({first},{second},None))"
