"""Filter price rows by date, fuel type and non-null price."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOKBACK_DAYS = 30


def filter_priced(prices: DataFrame) -> DataFrame:
    """Return rows with a non-null price, including zero."""
    return prices.filter(F.isnotnull("retail_price"))


def date_literal(day: date | None) -> Column:
    """Build a date literal. None (an empty table's latest date) becomes null and matches no row."""
    return F.lit(day and day.isoformat()).cast("date")


def get_latest_date(df: DataFrame, date_column: str = "applicable_on") -> date | None:
    """Collect the latest date, so filters on it can prune partitions and skip row groups."""
    return df.agg(F.max(date_column)).first()[0]


def count_rows_by_date(
    df: DataFrame, date_column: str = "applicable_on"
) -> dict[date, int]:
    """Collect row counts per date, oldest first. The result is bounded by the number of dates."""
    dates = df.select(F.col(date_column).cast("date")).dropna()
    return dict(sorted(dates.groupBy(date_column).count().collect()))


def is_in_dates(date_column: str, dates: Iterable[date]) -> Column:
    """Build a predicate that is true where `date_column` is one of `dates`."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return (
        F.expr(f"{date_column} IN ({date_literals})") if date_literals else F.lit(False)
    )


def filter_latest_date(df: DataFrame, date_column: str = "applicable_on") -> DataFrame:
    """Return the rows for the latest date in the whole table."""
    return df.filter(
        F.col(date_column) == date_literal(get_latest_date(df, date_column))
    )


def filter_recent_priced(
    prices: DataFrame, as_of: date | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return priced rows from `lookback_days` before `as_of` onward, with no upper bound.

    `as_of` defaults to the table's latest date, even if all prices on that date are null.
    """
    start_date = F.date_sub(
        date_literal(as_of or get_latest_date(prices)), lookback_days
    )
    return filter_priced(prices).filter(F.col("applicable_on") >= start_date)


def filter_by_fuels(df: DataFrame, fuel_types: Sequence[str]) -> DataFrame:
    """Return the history or forecast rows that exactly match one of `fuel_types`."""
    return df.filter(F.col("fuel_type").isin(list(fuel_types)))
