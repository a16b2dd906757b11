"""Date tokens of a suite, resolved against an explicit as-of date.

These helpers run on the driver over configuration values only (a few
strings per job); no data passes through them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

_RELATIVE = re.compile(r"^current_date(?:_minus_(\d+))?$", re.IGNORECASE)
_DAY = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
_MONTH = re.compile(r"^(\d{4})-(\d{2})$")
_YEAR = re.compile(r"^(\d{4})$")


@dataclass(frozen=True)
class DateToken:
    """A resolved date token: the date and how precisely it was written."""

    value: date
    grain: str  # "day", "month", "year" or "relative"


def is_none_token(token: str | None) -> bool:
    return token is None or str(token).strip() == "" or str(token).strip().lower() == "none"


def as_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def resolve_token(token: str | None, as_of: date) -> DateToken | None:
    """Resolve a start or end token; ``None`` for the ``None`` token.

    ``current_date_minus_N`` (any case) is midnight N days before ``as_of``;
    bare ``current_date`` is ``as_of`` itself.
    """
    if is_none_token(token):
        return None
    text = str(token).strip()
    m = _RELATIVE.match(text)
    if m:
        days = int(m.group(1) or 0)
        return DateToken(as_of - timedelta(days=days), "relative")
    m = _DAY.match(text)
    if m:
        return DateToken(date(int(m.group(1)), int(m.group(2)), int(m.group(3))), "day")
    m = _MONTH.match(text)
    if m:
        return DateToken(date(int(m.group(1)), int(m.group(2)), 1), "month")
    m = _YEAR.match(text)
    if m:
        return DateToken(date(int(m.group(1)), 1, 1), "year")
    raise ValueError(f"unreadable date token {token!r}")


def resolve_rule_date(token: str | None, as_of: date) -> date | None:
    """Date a metric rule reads its metrics from; ``None`` means the period's own."""
    resolved = resolve_token(token, as_of)
    return None if resolved is None else resolved.value


def add_months(d: date, months: int) -> date:
    total = d.year * 12 + (d.month - 1) + months
    return date(total // 12, total % 12 + 1, 1)


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def year_start(d: date) -> date:
    return date(d.year, 1, 1)


def midnight(d: date) -> datetime:
    return datetime(d.year, d.month, d.day)
