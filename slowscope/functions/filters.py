"""Row predicates of the reports, built as one Catalyst expression each.

Predicates stay on plain stored columns so that Parquet can push them down
(equality on database/namespace, ranges on ts_epoch).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowscope.functions.common import all_of
from slowscope.schemas import SYSTEM_DATABASES, SYSTEM_USERS


def _with_day_bounds(df, cond: Column, start_ts: int | None, end_ts: int | None):
    """Apply ``cond``, plus an event_date range when the table is partitioned by event date.

    The day range is implied by the epoch bounds (event_date is the UTC day of
    ts_epoch), so it changes no result; it lets Parquet skip whole partitions.
    """
    out = df.where(cond)
    if "event_date" in df.columns:
        if start_ts is not None:
            out = out.where(F.col("event_date") >= F.date_from_unix_date(F.lit(int(start_ts) // 86400)))
        if end_ts is not None:
            out = out.where(F.col("event_date") <= F.date_from_unix_date(F.lit(int(end_ts) // 86400)))
    return out


def _unset(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip() == "")


@dataclass(frozen=True)
class SlowQueryFilter:
    """Optional slow-query filters: equality, inclusive epoch bounds, system exclusion.

    ``exclude_system`` applies only when no database is chosen; it keeps rows
    whose database is not null and not a server database.
    """

    database: str | None = None
    namespace: str | None = None
    start_ts: int | None = None
    end_ts: int | None = None
    exclude_system: bool = False

    def without_all(self) -> "SlowQueryFilter":
        """Treat blank or 'all' database/namespace as unset (menu semantics)."""

        def clean(v):
            return None if _unset(v) or str(v).strip().lower() == "all" else v

        return replace(self, database=clean(self.database), namespace=clean(self.namespace))

    def column(self) -> Column:
        conds: list[Column] = []
        if self.database is not None:
            conds.append(F.col("database") == F.lit(self.database))
        elif self.exclude_system:
            conds.append(F.col("database").isNotNull() & ~F.col("database").isin(*SYSTEM_DATABASES))
        if self.namespace is not None:
            conds.append(F.col("namespace") == F.lit(self.namespace))
        if self.start_ts is not None:
            conds.append(F.col("ts_epoch") >= F.lit(int(self.start_ts)))
        if self.end_ts is not None:
            conds.append(F.col("ts_epoch") <= F.lit(int(self.end_ts)))
        return all_of(conds)

    def apply(self, df):
        """Rows of ``df`` that pass, with event-date partition pruning where possible."""
        return _with_day_bounds(df, self.column(), self.start_ts, self.end_ts)


def timed_rows() -> Column:
    """Rows with a usable event time."""
    return F.col("ts_epoch").isNotNull() & (F.col("ts_epoch") > 0)


def user_database() -> Column:
    """Rows whose database is known and not a server database."""
    return F.col("database").isNotNull() & ~F.col("database").isin(*SYSTEM_DATABASES)


def plan_class(plan: str | None) -> Column:
    """Plan class filter: COLLSCAN/IXSCAN by upper-case prefix, OTHER, or any other exact value."""
    if _unset(plan):
        return F.lit(True)
    p = plan.strip().upper()
    ps = F.col("plan_summary")
    if p in ("COLLSCAN", "IXSCAN"):
        return F.upper(ps).startswith(p)
    if p == "OTHER":
        return ps.isNull() | (ps == "") | ~ps.isin("COLLSCAN", "IXSCAN")
    return F.upper(ps) == F.lit(p)


def non_system_user_ci(c: str = "user") -> Column:
    """lower(user), null read as '', is not a system account."""
    return ~F.lower(F.coalesce(F.col(c), F.lit(""))).isin(*SYSTEM_USERS)


@dataclass(frozen=True)
class AuthFilter:
    """Equality filters on authentication rows plus inclusive epoch bounds."""

    database: str | None = None
    user: str | None = None
    mechanism: str | None = None
    result: str | None = None
    remote_address: str | None = None
    start_ts: int | None = None
    end_ts: int | None = None

    def column(self) -> Column:
        conds: list[Column] = []
        for name in ("database", "user", "mechanism", "result", "remote_address"):
            value = getattr(self, name)
            if value is not None:
                conds.append(F.col(name) == F.lit(value))
        if self.start_ts is not None:
            conds.append(F.col("ts_epoch") >= F.lit(int(self.start_ts)))
        if self.end_ts is not None:
            conds.append(F.col("ts_epoch") <= F.lit(int(self.end_ts)))
        return all_of(conds)

    def apply(self, df):
        """Rows of ``df`` that pass, with event-date partition pruning where possible."""
        return _with_day_bounds(df, self.column(), self.start_ts, self.end_ts)


@dataclass(frozen=True)
class ConnectionFilter:
    """Inclusive epoch bounds and application-name equality on connection rows."""

    start_ts: int | None = None
    end_ts: int | None = None
    app_name: str | None = None

    def column(self) -> Column:
        conds: list[Column] = []
        if self.start_ts is not None:
            conds.append(F.col("ts_epoch") >= F.lit(int(self.start_ts)))
        if self.end_ts is not None:
            conds.append(F.col("ts_epoch") <= F.lit(int(self.end_ts)))
        if self.app_name is not None:
            conds.append(F.col("app_name") == F.lit(self.app_name))
        return all_of(conds)

    def apply(self, df):
        """Rows of ``df`` that pass, with event-date partition pruning where possible."""
        return _with_day_bounds(df, self.column(), self.start_ts, self.end_ts)
