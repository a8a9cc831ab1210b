"""Column expressions for flight records: standardizing, status rules, clock parts.

The raw monthly files deliver every measure as text (``'-5.00'``), flags as
``'1.00'`` for true, clock times as ``hhmm`` text with midnight ``2400``.
All conversions use ``try_cast`` so a bad value becomes null instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_TIME_LIMIT = 15.0

# Standardized view: (view column, raw column, kind). Kind "text" copies the
# value, "number" reads decimal text as double, "flag" is true only for '1.00'.
STANDARD_COLUMNS = [
    ("FL_DATE", "FlightDate", "text"),
    ("UNIQUE_CARRIER", "Reporting_Airline", "text"),
    ("ORIGIN_AIRPORT_SEQ_ID", "OriginAirportSeqID", "text"),
    ("ORIGIN", "Origin", "text"),
    ("DEST_AIRPORT_SEQ_ID", "DestAirportSeqID", "text"),
    ("DEST", "Dest", "text"),
    ("CRS_DEP_TIME", "CRSDepTime", "text"),
    ("DEP_TIME", "DepTime", "text"),
    ("DEP_DELAY", "DepDelay", "number"),
    ("TAXI_OUT", "TaxiOut", "number"),
    ("WHEELS_OFF", "WheelsOff", "text"),
    ("WHEELS_ON", "WheelsOn", "text"),
    ("TAXI_IN", "TaxiIn", "number"),
    ("CRS_ARR_TIME", "CRSArrTime", "text"),
    ("ARR_TIME", "ArrTime", "text"),
    ("ARR_DELAY", "ArrDelay", "number"),
    ("CANCELLED", "Cancelled", "flag"),
    ("DIVERTED", "Diverted", "flag"),
    ("DISTANCE", "Distance", "text"),
]

FLAG_TRUE = "1.00"
NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_number(col: str | Column) -> Column:
    """Decimal text to double; null, empty or non-numeric text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def to_flag(col: str | Column) -> Column:
    """True exactly when the text is ``'1.00'``; null and ``'1'`` are false."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(FLAG_TRUE))


def raw_names(columns: Collection[str]) -> list[str]:
    """The raw columns behind the named view columns."""
    return [raw_col for view_col, raw_col, _ in STANDARD_COLUMNS if view_col in columns]


def standardize_flights(raw: DataFrame, keep: list[str] | None = None,
                        columns: Collection[str] | None = None) -> DataFrame:
    """Project raw flight records to the renamed, typed view columns, all 19 or those of ``columns``.

    ``keep`` names further raw columns to pass through unchanged.
    """
    exprs = [F.col(c) for c in (keep or [])]
    for view_col, raw_col, kind in STANDARD_COLUMNS:
        if columns is not None and view_col not in columns:
            continue
        if kind == "number":
            exprs.append(to_number(raw_col).alias(view_col))
        elif kind == "flag":
            exprs.append(to_flag(raw_col).alias(view_col))
        else:
            exprs.append(F.col(raw_col).alias(view_col))
    return raw.select(*exprs)


def is_on_time(delay: str | Column = "ARR_DELAY", limit: float = ON_TIME_LIMIT) -> Column:
    """True when the delay is under the limit; a null delay is not on time."""
    c = F.col(delay) if isinstance(delay, str) else delay
    return F.coalesce(c < F.lit(limit), F.lit(False))


def threshold_label(delay: str | Column = "ARR_DELAY", limit: float = ON_TIME_LIMIT,
                    below: str = "ON TIME", otherwise: str = "LATE") -> Column:
    """Two-way label: ``below`` under the limit, ``otherwise`` for the rest, null included."""
    return F.when(is_on_time(delay, limit), F.lit(below)).otherwise(F.lit(otherwise))


def flight_status(delay: str | Column = "ARR_DELAY", cancelled: str | Column = "CANCELLED",
                  diverted: str | Column = "DIVERTED", limit: float = ON_TIME_LIMIT) -> Column:
    """Five-way status, first that applies: cancelled, diverted, on time, late, unknown."""
    d = F.col(delay) if isinstance(delay, str) else delay
    can = F.col(cancelled) if isinstance(cancelled, str) else cancelled
    div = F.col(diverted) if isinstance(diverted, str) else diverted
    return (F.when(can, F.lit("CANCELLED"))
             .when(div, F.lit("DIVERTED"))
             .when(d < F.lit(limit), F.lit("ON TIME"))
             .when(d >= F.lit(limit), F.lit("LATE"))
             .otherwise(F.lit("UNKNOWN")))


def hhmm_hour(col: str | Column) -> Column:
    """Hour of an ``hhmm`` clock text; ``2400`` is hour 0, non-numeric is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.floor(c.try_cast("int") / 100).cast("int"), F.lit(24))


def day_of_week(col: str | Column) -> Column:
    """Weekday of a date, 1 for Sunday through 7 for Saturday."""
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofweek(c)


def completed(df: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return df.where(~F.col("CANCELLED") & ~F.col("DIVERTED"))
