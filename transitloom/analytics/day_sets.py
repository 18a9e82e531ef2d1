"""Date sets encoded as bitsets, so a year of service takes six bigints instead of 365 rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from transitloom.functions.columns import exprs
from transitloom.model import SERVICE_KEY, Feeds
from transitloom.operators.calendar import Period, service_days

_BITS_PER_COLUMN = 64


class DateBitsets:
    """Sets of dates within a period, stored in bigint `columns` with one bit per date."""

    def __init__(self, period: Period):
        self.period = period
        self.columns = [
            f"days_{word_index}"
            for word_index in range(-(-period.n_days // _BITS_PER_COLUMN))
        ]

    def of_services(self, feeds: Feeds) -> DataFrame:
        """Return a bitset of operating dates for each service that runs during the period."""
        word_exprs = (
            f"bit_or(IF(day_no DIV {_BITS_PER_COLUMN} = {word_index}, shiftleft(1L, day_no % {_BITS_PER_COLUMN}), 0)) AS {name}"
            for word_index, name in enumerate(self.columns)
        )
        return (
            service_days(feeds, self.period)
            .selectExpr(
                *SERVICE_KEY,
                f"datediff(service_date, DATE '{self.period.first}') AS day_no",
            )
            .groupBy(*SERVICE_KEY)
            .agg(*exprs(*word_exprs))
        )

    def union(
        self, df: DataFrame, group_columns: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Return one row per group with the union of its date bitsets and any additional `aggregates`."""
        return df.groupBy(*group_columns).agg(
            *exprs(*(f"bit_or({name}) AS {name}" for name in self.columns)), *aggregates
        )

    def explode(self, df: DataFrame) -> DataFrame:
        """Explode each row's bitset into one row per `service_date`."""
        word_expr = f"array({', '.join(self.columns)})[day_no DIV {_BITS_PER_COLUMN}]"
        return (
            df.selectExpr(
                "*", f"explode(sequence(0, {self.period.n_days - 1})) AS day_no"
            )
            .filter(f"bit_get({word_expr}, day_no % {_BITS_PER_COLUMN}) = 1")
            .selectExpr(
                "*", f"date_add(DATE '{self.period.first}', day_no) AS service_date"
            )
            .drop("day_no", *self.columns)
        )
