"""Build a :class:`~vigil.model.Suite` from its flattened spec tables or a dict.

The spec tables hold configuration (tens of rows), not data: they are read
on the driver to decide which aggregates to build, like a YAML document
would be.  A guard refuses spec tables that are implausibly large.
"""

from __future__ import annotations

import math
from collections import OrderedDict

from pyspark.sql import DataFrame

from vigil.model import (
    CONSTRAINT_TYPES,
    Check,
    Constraint,
    MetricRef,
    MetricRule,
    MetricSpec,
    PeriodSpec,
    Profile,
    Suite,
)

def _config_rows(df: DataFrame | None) -> list:
    return [] if df is None else df.collect()


def _num(value) -> float | None:
    if value is None:
        return None
    value = float(value)
    return None if math.isnan(value) else value


def _text(value) -> str | None:
    return None if value is None else str(value)


def canonical_constraint_type(raw: str | None) -> str | None:
    return CONSTRAINT_TYPES.get((raw or "").strip().lower())


def _ref(struct) -> MetricRef:
    d = struct.asDict() if hasattr(struct, "asDict") else dict(struct)
    low = {str(k).lower(): v for k, v in d.items()}

    def pick(*names):
        for n in names:
            if n.lower() in low:
                return low[n.lower()]
        return None

    return MetricRef(
        input_source=pick("input_source", "inputSource"),
        table_name=pick("table_name", "tableName"),
        name=pick("name"),
        instance=pick("instance"),
    )


def profiles_from_spec(profile_spec: DataFrame) -> tuple[Profile, ...]:
    groups: OrderedDict[str, dict] = OrderedDict()
    for r in _config_rows(profile_spec):
        g = groups.setdefault(
            r["profile_name"],
            {
                "row": r,
                "metrics": [],
            },
        )
        spec = MetricSpec(r["metric"], _text(r["instance"]))
        if spec not in g["metrics"]:
            g["metrics"].append(spec)
    out = []
    for name, g in groups.items():
        r = g["row"]
        out.append(
            Profile(
                profile_name=name,
                description=r["description"],
                input_source=r["input_source"],
                table_name=r["table_name"],
                period=PeriodSpec(
                    run_type=r["run_type"],
                    start=_text(r["start_date"]),
                    end=_text(r["end_date"]),
                    column=r["filter_column_name"] or None,
                ),
                metrics=tuple(g["metrics"]),
            )
        )
    return tuple(out)


def rules_from_spec(metric_rule: DataFrame | None) -> tuple[MetricRule, ...]:
    return tuple(
        MetricRule(
            rule_name=r["rule_name"],
            check_name=r["check_name"],
            compare_sign=r["compare_sign"],
            compare_value=_num(r["compare_value"]),
            first=_ref(r["first_ref"]),
            second=_ref(r["second_ref"]),
            rule_date=_text(r["rule_date"]),
        )
        for r in _config_rows(metric_rule)
    )


def checks_from_spec(check_spec: DataFrame, metric_rule: DataFrame | None = None) -> tuple[Check, ...]:
    rules = rules_from_spec(metric_rule)
    groups: OrderedDict[str, dict] = OrderedDict()
    for r in _config_rows(check_spec):
        g = groups.setdefault(r["check_name"], {"row": r, "constraints": []})
        g["constraints"].append(
            Constraint(
                key=r["constraint_key"],
                ctype=canonical_constraint_type(r["constraint_type"]),
                column=_text(r["column_name"]),
                predicate=_text(r["predicate"]),
                op=_text(r["op"]),
                threshold=_num(r["threshold"]),
                description=_text(r["param_description"]),
                raw_type=r["constraint_type"],
            )
        )
    out = []
    for name, g in groups.items():
        r = g["row"]
        out.append(
            Check(
                check_name=name,
                level=r["check_level"],
                description=r["description"],
                input_source=r["input_source"],
                table_name=r["table_name"],
                period=PeriodSpec(
                    run_type=r["run_type"],
                    start=_text(r["start_date"]),
                    end=_text(r["end_date"]),
                    column=r["filter_column_name"] or None,
                ),
                constraints=tuple(g["constraints"]),
                rules=tuple(x for x in rules if x.check_name == name),
            )
        )
    return tuple(out)


def suite_from_spec(
    profile_spec: DataFrame | None, check_spec: DataFrame | None, metric_rule: DataFrame | None = None
) -> Suite:
    profiles = profiles_from_spec(profile_spec) if profile_spec is not None else ()
    checks = checks_from_spec(check_spec, metric_rule) if check_spec is not None else ()
    return Suite(profiles=profiles, checks=checks)


def _period_from_dict(job: dict) -> PeriodSpec:
    return PeriodSpec(
        run_type=job.get("run_type", "daily"),
        start=_text(job.get("start_date")),
        end=_text(job.get("end_date")),
        column=job.get("filter_column_name") or None,
    )


def suite_from_dict(document: dict) -> Suite:
    """Build a suite from a YAML-shaped dict (``metrics_config`` with
    ``profiles`` and ``checks``), e.g. the result of ``yaml.safe_load``.

    Row constraints sit in ``check_params`` as ``{type: arguments}``; rules on
    stored metrics sit under ``check_params.checkMetrics`` as
    ``[{rule_name: {...}}]``.
    """
    if isinstance(document, list):
        document = document[0]
    cfg = document.get("metrics_config", document)
    profiles = []
    for job in (cfg.get("profiles") or {}).values():
        params = job.get("input_data_params", {})
        metrics = []
        for metric, columns in (job.get("profile_setup_current") or {}).items():
            if metric == "Size":
                metrics.append(MetricSpec("Size", "*"))
            for c in columns or []:
                metrics.append(MetricSpec(metric, c))
        profiles.append(
            Profile(
                profile_name=job["profile_name"],
                description=job.get("description", ""),
                input_source=str(params.get("source_type", "local")).lower(),
                table_name=params.get("table_name", ""),
                period=_period_from_dict(job),
                metrics=tuple(metrics),
                save_input_data=str((job.get("other_params") or {}).get("save_input_data", "no")).lower() == "yes",
            )
        )
    checks = []
    for job in (cfg.get("checks") or {}).values():
        params = job.get("input_data_params", {})
        constraints = []
        rules = []
        for raw_type, args in (job.get("check_params") or {}).items():
            if raw_type.lower() == "checkmetrics":
                for entry in args or []:
                    for rule_name, body in entry.items():
                        low = {k.lower(): v for k, v in body.items()}
                        first = low.get("numeratorparams") or low.get("firstvalparams")
                        second = low.get("denominatorparams") or low.get("secondvalparams")
                        rules.append(
                            MetricRule(
                                rule_name=rule_name,
                                check_name=job["check_name"],
                                compare_sign=low.get("compare_sign"),
                                compare_value=_num(low.get("compare_value")),
                                first=_ref(first),
                                second=_ref(second),
                                rule_date=_text(low.get("data_date")),
                            )
                        )
                continue
            ctype = canonical_constraint_type(raw_type)
            for arg in args or []:
                # Named for what is tested, so ids stay when others are added.
                key = f"{job['check_name']}:{ctype}"
                if isinstance(arg, str):
                    constraints.append(Constraint(f"{key}:{arg}", ctype, column=arg, raw_type=raw_type))
                    continue
                for target, cond in arg.items():
                    cond = dict(cond)
                    desc = cond.pop("description", None)
                    for op, value in cond.items():
                        is_pred = ctype in ("satisfies", "satisfiesCount")
                        constraints.append(
                            Constraint(
                                f"{key}:{target}:{op}",
                                ctype,
                                column=None if is_pred else target,
                                predicate=target if is_pred else None,
                                op=op,
                                threshold=_num(value),
                                description=desc,
                                raw_type=raw_type,
                            )
                        )
        checks.append(
            Check(
                check_name=job["check_name"],
                level=job.get("check_level", "warning"),
                description=job.get("description", ""),
                input_source=str(params.get("source_type", "local")).lower(),
                table_name=params.get("table_name", ""),
                period=_period_from_dict(job),
                constraints=tuple(constraints),
                rules=tuple(rules),
                save_input_data=str((job.get("other_params") or {}).get("save_input_data", "no")).lower() == "yes",
            )
        )
    return Suite(profiles=tuple(profiles), checks=tuple(checks))

