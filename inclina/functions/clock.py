"""Calendar functions for ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
)

CALENDAR_PARTS = {"month": month, "day": dayofmonth, "hour": hour, "minute": minute}


def epoch_seconds(timestamp_col: str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, counted on a clock without daylight saving."""
    return (col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    seconds = extract(lit("SECOND"), timestamp_col)
    return col(timestamp_col) - make_dt_interval(
        mins=minute(timestamp_col), secs=seconds
    )
