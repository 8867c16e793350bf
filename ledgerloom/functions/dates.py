"""Validation and parsing of the free-text dates in filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.model import FieldAccessor
from ledgerloom.operators.barrier import with_columns_once

# A 4-digit year followed by a 1-2 digit month and day. Year zero is invalid.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"

_DATE_SOURCE_COLUMNS = {
    "start_date": "period_start",
    "end_date": "period_end",
    "filed_date": "filed",
}


def parse_date(column: str, field: FieldAccessor = F.col) -> Column:
    """Parse a string column as a date, or null if invalid. A plain cast would accept `2021`."""
    text = field(column)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def with_dates(datapoints: DataFrame, *names: str) -> DataFrame:
    """Add the requested columns (`start_date`, `end_date`, `filed_date`), null where invalid."""
    return with_columns_once(
        datapoints, {name: parse_date(_DATE_SOURCE_COLUMNS[name]) for name in names}
    )


def span_days(field: FieldAccessor = F.col) -> Column:
    """Return the number of days from `start_date` to `end_date`."""
    return F.datediff(field("end_date"), field("start_date"))


def to_epoch_hours(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole hours since the epoch, regardless of session time zone."""
    return F.expr(f"bigint({timestamp} - TIMESTAMP_NTZ '1970-01-01') div 3600")
