"""Load scheduling. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def utc_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, regardless of the session or system time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Timetable:
    """A schedule that starts at ``first_run`` and repeats every ``interval``."""

    first_run: datetime = datetime(2022, 3, 30, 8)
    interval: timedelta = timedelta(hours=12)

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0):
            raise ValueError("the interval between runs must be positive")

    def period_start(self, timestamp: Column) -> Column:
        """Floor the timestamp to the start of its period. Periods extend before the first run."""
        elapsed = timestamp - utc_literal(self.first_run)
        elapsed_micros = (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("long")
        offset_micros = F.pmod(elapsed_micros, F.lit(self.interval // _MICROSECOND))
        return timestamp - F.lit(_MICROSECOND) * offset_micros

    def next_run(self, timestamp: Column) -> Column:
        """Return the first scheduled run time at or after the timestamp."""
        next_start = self.period_start(timestamp - F.lit(_MICROSECOND)) + F.lit(
            self.interval
        )
        return F.greatest(next_start, utc_literal(self.first_run))
