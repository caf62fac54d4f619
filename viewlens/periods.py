"""Named date ranges for selecting a job's input days and assigning rows to periods."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

DAY_FORMAT = "%Y%m%d"


def day_name(day: date) -> str:
    """Format a date as ``yyyymmdd``, as used in daily input file and folder names."""
    return day.strftime(DAY_FORMAT)


def parse_day(name: str) -> date:
    """Parse a strict ``yyyymmdd`` string, raising ``ValueError`` for anything else."""
    day = datetime.strptime(name, DAY_FORMAT).date()
    if len(name) != 8 or not name.isascii() or not name.isdigit():
        raise ValueError(f"{name!r} is not written as yyyymmdd")
    return day


@dataclass(frozen=True)
class Period:
    """A named, inclusive date range. It is empty if ``last`` precedes ``first``."""

    name: str
    first: date
    last: date

    @classmethod
    def parse(cls, name: str, first: str, last: str) -> Period:
        """Create a period from two ``yyyymmdd`` strings."""
        return cls(name, parse_day(first), parse_day(last))

    @classmethod
    def from_text(cls, text: str) -> Period:
        """Parse a period from ``name:yyyymmdd-yyyymmdd``, the format returned by ``str()``."""
        match = re.fullmatch(r"(\w+):(\d{8})-(\d{8})", text)
        if not match:
            raise ValueError(f"{text!r} is not written as name:yyyymmdd-yyyymmdd")
        return cls.parse(*match.groups())

    def __str__(self) -> str:
        return f"{self.name}:{day_name(self.first)}-{day_name(self.last)}"

    def days(self) -> list[date]:
        """Return the period's days in ascending order."""
        num_days = (self.last - self.first).days + 1
        return [self.first + timedelta(days=offset) for offset in range(num_days)]

    def contains(self, date_col: str) -> Column:
        """Return a range predicate on ``date_col`` that Spark can push down to the scan."""
        return col(date_col).between(self.first, self.last)


# Default reporting periods. Every job allows them to be overridden.
APRIL = Period("April", date(2022, 4, 1), date(2022, 4, 30))
APRIL_HALVES = (
    Period("a", date(2022, 4, 1), date(2022, 4, 15)),
    Period("b", date(2022, 4, 16), date(2022, 4, 30)),
)
JUNE = Period("June", date(2022, 6, 1), date(2022, 6, 14))
JULY = Period("July", date(2022, 7, 1), date(2022, 7, 14))
SEARCH_PERIODS = (JUNE, JULY)


def day_list(periods: Sequence[Period]) -> list[date]:
    """Return the distinct days in the periods, in ascending order."""
    return sorted({day for period in periods for day in period.days()})


def date_spine(spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
    """Build a DataFrame with one ``Date`` row for each day in the periods."""
    days = lit(day_list(periods)).cast("array<date>")
    return spark.range(0, 1, 1, 1).select(explode(days).alias("Date"))


def in_periods(date_col: str, periods: Sequence[Period]) -> Column:
    """Return whether ``date_col`` falls within any of the periods."""
    return reduce(or_, (period.contains(date_col) for period in periods), lit(False))


def assign_period(df: DataFrame, date_col: str, periods: Sequence[Period]) -> DataFrame:
    """Keep rows that fall within one of the periods, and add its name as ``period``."""
    if len({period.name for period in periods}) < len(periods):
        raise ValueError("periods need different names")
    non_empty_periods = [period for period in periods if period.first <= period.last]
    for earlier, later in pairwise(
        sorted(non_empty_periods, key=lambda period: period.first)
    ):
        if later.first <= earlier.last:
            raise ValueError(f"periods {earlier.name!r} and {later.name!r} overlap")
    name_exprs = [when(period.contains(date_col), period.name) for period in periods]
    return df.filter(in_periods(date_col, periods)).withColumn(
        "period", coalesce(*name_exprs)
    )
