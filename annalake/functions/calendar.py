"""Yearly batch ranges and the validity dates derived from them.

All expressions use only ``timestamp_ntz`` and ``date``, so results are independent of the session time
zone. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open (currently valid) versions.
OPEN_YEAR = 2999
OPEN_END = f"TIMESTAMP_NTZ '{OPEN_YEAR}-12-31 00:00:00'"


@dataclass(frozen=True)
class Years:
    """An inclusive range of consecutive run years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1000 <= self.first <= self.last < OPEN_YEAR:
            raise ValueError(f"{self.first} to {self.last} is not a range of run years")

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    def __str__(self) -> str:
        return str(self.first) if len(self) == 1 else f"{self.first}-{self.last}"

    def split(self, size: int) -> list[Years]:
        """Split the range into chunks of at most ``size`` years."""
        starts = range(self.first, self.last + 1, size)
        return [Years(start, min(start + size - 1, self.last)) for start in starts]

    def include(self, year: str) -> Column:
        """Return a predicate that checks whether ``year`` is within the range."""
        return F.expr(f"{year} BETWEEN {self.first} AND {self.last}")

    def batches_hold(self, timestamp: str) -> Column:
        """Return a predicate that checks whether ``timestamp`` is within any yearly batch window.

        A window ends at exactly 23:59:59, so fractional timestamps in a year's last second match no batch.
        """
        windows = (
            f"{timestamp} BETWEEN TIMESTAMP_NTZ '{year}-01-01 00:00:00' AND TIMESTAMP_NTZ '{year}-12-31 23:59:59'"
            for year in self
        )
        return F.expr(" OR ".join(windows))


# Default year range for jobs.
BUSINESS_YEARS = Years(2013, 2017)


def open_end() -> Column:
    """Return the sentinel end timestamp for open versions."""
    return F.expr(OPEN_END)


def year_start(year: str | int) -> Column:
    """Return 1 January 00:00:00 of ``year``."""
    return F.expr(f"CAST(make_date({year}, 1, 1) AS TIMESTAMP_NTZ)")


def year_end(year: str | int) -> Column:
    """Return 31 December 23:59:59 of ``year``."""
    return F.expr(
        f"CAST(make_date({year} + 1, 1, 1) AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND"
    )


def end_before_next_version(next_start: str) -> Column:
    """Return a version's end timestamp: one second before ``next_start``, or ``OPEN_END`` if that is null."""
    return F.expr(f"coalesce({next_start} - INTERVAL 1 SECOND, {OPEN_END})")


def closing_year(end: str) -> Column:
    """Return the run year that closed a version ending at ``end``, or ``OPEN_YEAR`` if it is still open."""
    return F.expr(f"year({end} + INTERVAL 1 SECOND)")


def month_start(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def year_month(timestamp: str) -> Column:
    """Return the year and month of ``timestamp`` as a YYYYMM integer."""
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.expr(f"CAST(floor(CAST({end} - {start} AS DECIMAL(20, 6))) AS BIGINT)")


def to_ordinal_seconds(timestamp: str) -> Column:
    """Convert ``timestamp`` to whole seconds since 0001-01-01 00:00:00."""
    return F.expr(f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)")
