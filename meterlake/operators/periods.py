"""Calendar ranges the summaries cover, relative to one ``as_of`` instant.

All bounds are computed once on the driver as literals, so Catalyst folds them
and pushes the range down to the Parquet scan as row-group filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reporting instant: the summaries cover everything before its month.
DEFAULT_AS_OF = datetime(2022, 6, 15, 12, 0, 0, tzinfo=timezone.utc)


def as_instant(as_of) -> datetime:
    """Accept a datetime (naive means UTC) or an ISO string."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def month_start(as_of) -> datetime:
    t = as_instant(as_of)
    return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def day_start(as_of) -> datetime:
    t = as_instant(as_of)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def add_months(t: datetime, months: int) -> datetime:
    """Shift a month start by whole months."""
    index = t.year * 12 + (t.month - 1) + months
    return t.replace(year=index // 12, month=index % 12 + 1)


def _between(ts: Column, low: datetime | None, high: datetime) -> Column:
    cond = ts < F.lit(high)
    if low is not None:
        cond = (ts >= F.lit(low)) & cond
    return cond


def closed_months(as_of=DEFAULT_AS_OF, ts: str = "use_timestamp") -> Column:
    """All history before the start of ``as_of``'s month."""
    return _between(F.col(ts), None, month_start(as_of))


def trailing_months(as_of=DEFAULT_AS_OF, months: int = 4, ts: str = "use_timestamp") -> Column:
    """The ``months`` closed months just before ``as_of``'s month: [M - n months, M)."""
    m = month_start(as_of)
    return _between(F.col(ts), add_months(m, -months), m)


def recent_hours(as_of=DEFAULT_AS_OF, ts: str = "use_timestamp") -> Column:
    """[M - 1 month, D - 1 day): reaches into the open month but leaves out today and yesterday."""
    m = month_start(as_of)
    d = day_start(as_of)
    return _between(F.col(ts), add_months(m, -1), d - timedelta(days=1))


def only_components(names) -> Column:
    """Rows whose component is exactly one of ``names``."""
    return F.col("used_component").isin(list(names))
