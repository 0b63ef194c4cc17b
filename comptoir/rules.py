"""Central configuration of the shop's business rules."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Sentinel end date for the current version of a dimension record.
OPEN_END = date(2099, 12, 31)

# Fixed-date public holidays as (month, day), and the years for which the calendar flags them.
HOLIDAY_DATES = ((1, 1), (1, 11), (5, 1), (7, 30), (8, 14), (11, 6), (11, 18))
HOLIDAY_YEARS = (2022, 2023, 2024, 2025)
HOLIDAYS = tuple(
    date(year, month, day) for year in HOLIDAY_YEARS for month, day in HOLIDAY_DATES
)

# Start and end dates of Ramadan, inclusive.
RAMADAN_PERIODS = (
    (date(2022, 4, 2), date(2022, 5, 1)),
    (date(2023, 3, 22), date(2023, 4, 20)),
    (date(2024, 3, 10), date(2024, 4, 9)),
    (date(2025, 3, 1), date(2025, 3, 29)),
)


@dataclass(frozen=True)
class Rules:
    """Run parameters. Jobs never read the system clock, so output is deterministic for the same rules and input."""

    run_date: date = date(2026, 1, 1)
    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    holidays: tuple[date, ...] = HOLIDAYS
    ramadan_periods: tuple[tuple[date, date], ...] = RAMADAN_PERIODS
    tax_rate: Decimal = Decimal("0.20")
    tax_tolerance: Decimal = Decimal("0.02")
    gold_from: int = 15_000
    silver_from: int = 5_000
    segment_months: int = 12
    late_after_days: int = 3
    min_age: int = 16
    max_age: int = 100

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("the calendar ends before it starts")
        if self.gold_from < self.silver_from:
            raise ValueError("the Gold threshold lies below the Silver one")


DEFAULT_RULES = Rules()
