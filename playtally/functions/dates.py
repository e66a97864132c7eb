"""SQL helpers for UTC dates and calendar periods, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, time

from playtally.settings import ReportingWindow

MILLIS_PER_DAY = 86_400_000
_EPOCH = date(1970, 1, 1)
_MIN_EPOCH_MILLIS = (date.min - _EPOCH).days * MILLIS_PER_DAY
_MAX_EPOCH_MILLIS = ((date.max - _EPOCH).days + 1) * MILLIS_PER_DAY - 1


def literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def within(day: str, window: ReportingWindow) -> str:
    return f"{day} BETWEEN {literal(window.start)} AND {literal(window.end)}"


def clock_within(clock: str, window: ReportingWindow) -> str:
    """Test whether a UTC timestamp is in the window. The column is not cast, which allows predicate pushdown."""
    return f"{clock} BETWEEN TIMESTAMP_NTZ '{window.start}' AND TIMESTAMP_NTZ '{window.end} {time.max}'"


def epoch_millis_to_date(millis: str) -> str:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    days_since_year_one = (
        f"CAST(({millis} - ({_MIN_EPOCH_MILLIS}L)) DIV {MILLIS_PER_DAY} AS INT)"
    )
    return (
        f"CASE WHEN {millis} BETWEEN {_MIN_EPOCH_MILLIS}L AND {_MAX_EPOCH_MILLIS}L "
        f"THEN date_add({literal(date.min)}, {days_since_year_one}) END"
    )


def days_in_month(day: str) -> str:
    return f"dayofmonth(last_day({day}))"


@dataclass(frozen=True)
class Grain:
    """A calendar granularity: day, week (starting on Monday) or month."""

    name: str
    adjective: str

    @property
    def letter(self) -> str:
        return self.name[0]

    def start(self, day: str) -> str:
        """Truncate `day` to the first day of its period."""
        return day if self.name == "day" else f"trunc({day}, '{self.name}')"

    def shift(self, period_start: str, num_periods: str | int) -> str:
        """Return the start date of the period `num_periods` after the one beginning on `period_start`."""
        if self.name == "month":
            return f"add_months({period_start}, {num_periods})"
        return f"date_add({period_start}, {7 if self.name == 'week' else 1} * ({num_periods}))"

    def starts_in(self, window: ReportingWindow) -> str:
        """Return an array of the start dates of all periods that overlap the window."""
        first_start = self.start(literal(window.start))
        last_start = self.start(literal(window.end))
        return f"sequence({first_start}, {last_start}, INTERVAL 1 {self.name})"


DAY = Grain("day", "daily")
WEEK = Grain("week", "weekly")
MONTH = Grain("month", "monthly")

GRAINS = (DAY, WEEK, MONTH)
PERIOD_GRAINS = (WEEK, MONTH)
