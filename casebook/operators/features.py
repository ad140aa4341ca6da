"""Feature columns derived from a row's own values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casebook.functions.calendar import DAY_PARTS, DEFAULT_DAY_PART, day_part, month_name, weekday_name


def calendar_features(df: DataFrame, date: str = "date", time: str | None = "time", parts=DAY_PARTS,
                      default_part: str = DEFAULT_DAY_PART) -> DataFrame:
    """Add ``time_of_day`` (from clock text), ``day_of_week`` and ``month_name``."""
    cols = {}
    if time is not None:
        cols["time_of_day"] = day_part(time, parts, default_part)
    cols["day_of_week"] = weekday_name(date)
    cols["month_name"] = month_name(date)
    return df.withColumns(cols)
