"""The date range covered by a load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.clock import calendar_date, timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must start before it ends, got {self.start} to {self.end}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @property
    def label(self) -> str:
        """A path-safe name, such as `2024-01-01_2024-02-01`."""
        return f"{self.start}_{self.end}"

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days)
        ]

    def date_keys(self) -> list[int]:
        return [int(f"{day:%Y%m%d}") for day in self.days()]

    def calendar(self) -> Column:
        """Return all dates in the period as an array column."""
        return F.sequence(F.lit(self.start), F.lit(self.end - timedelta(days=1)))

    def contains(self, timestamp: Column) -> Column:
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )


@dataclass(frozen=True)
class PerRowMonth:
    """A per-row period: the month whose first day is in `column`. Allows loading multiple months in one pass."""

    column: str = "load_month"

    def contains(self, timestamp: Column) -> Column:
        return F.trunc(calendar_date(timestamp), "month") == F.col(self.column)


class UnboundedPeriod:
    """A period that accepts every timestamp, for validating rows against the other rules only."""

    def contains(self, timestamp: Column) -> Column:
        return F.lit(True)


Timeframe = Period | PerRowMonth | UnboundedPeriod
