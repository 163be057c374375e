"""Column expressions shared by the operators.

All date logic is computed from epoch values, so results do not depend on
the session time zone: a day is a UTC calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WET_MONTHS = (10, 11, 12, 1, 2, 3, 4)   # October to April
DRY_MONTHS = (5, 6, 7, 8, 9)             # May to September
WET_SEASON = "Wet season"
DRY_SEASON = "Dry season"
WHOLE_YEAR = "Whole year"

# Lower edges of the age bands, in years, after 'under 18'.
AGE_BAND_EDGES = (18, 25, 35, 45, 55, 65, 75, 85, 95)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def epoch_seconds_to_ts(seconds: str | Column) -> Column:
    """Epoch seconds to a timestamp, keeping the fraction to the microsecond."""
    return F.timestamp_micros(F.round(col(seconds) * 1_000_000).cast("long"))


def epoch_millis_to_ts(millis: str | Column) -> Column:
    return F.timestamp_millis(col(millis).cast("long"))


def whole_seconds(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp with the fraction dropped."""
    return F.unix_seconds(col(ts))


ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def parse_iso_utc(text: str | Column) -> Column:
    """ISO-8601 text (``2024-01-01T00:00:00Z``) to a timestamp; without a zone it is UTC.

    Malformed text gives null.
    """
    c = col(text)
    zoned = F.when(c.rlike("(Z|[+-][0-9]{2}:[0-9]{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIME), zoned.try_cast("timestamp"))


def parse_us_date(text: str | Column) -> Column:
    """Strict ``MM/dd/yyyy`` text to a date; anything else, or an impossible date, is null."""
    c = col(text)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                  F.try_to_date(c, "MM/dd/yyyy"))


def completed_years(born: str | Column, as_of: str | Column) -> Column:
    """Whole years completed between two dates (negative for a future birth date)."""
    b, a = col(born), col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band(dob: str | Column, as_of: str | Column) -> Column:
    """Age band label: 'under 18', '18-25', ... '85-95', '95+'; null dob is 'invalid age'."""
    age = completed_years(dob, as_of)
    expr = F.when(col(dob).isNull(), F.lit("invalid age")).when(
        age < AGE_BAND_EDGES[0], F.lit("under 18"))
    for lo, hi in zip(AGE_BAND_EDGES, AGE_BAND_EDGES[1:]):
        expr = expr.when(age < hi, F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit(f"{AGE_BAND_EDGES[-1]}+"))


def flag_valid(value: str | Column) -> Column:
    """False for a zero or negative reading, true otherwise - a null reading counts as valid."""
    return F.when(col(value) <= 0, F.lit(False)).otherwise(F.lit(True))


def season_label(ts: str | Column) -> Column:
    """'Wet season' for October-April, 'Dry season' for May-September (UTC month)."""
    m = F.month(utc_date(ts))
    return (F.when(m.isin(*WET_MONTHS), F.lit(WET_SEASON))
            .when(m.isin(*DRY_MONTHS), F.lit(DRY_SEASON)))


def periods(ts: str | Column) -> Column:
    """Array of the periods a day belongs to: its season and the whole year."""
    return F.array(season_label(ts), F.lit(WHOLE_YEAR))


def use_case_of(node_id: str | Column) -> Column:
    """Use-case id of a node or path id: the text before the first '_'."""
    return F.substring_index(col(node_id), "_", 1)


def is_stage(node_type: str | Column) -> Column:
    """A node is a processing stage when its type is 'Transformation', ignoring case."""
    return F.lower(col(node_type)) == F.lit("transformation")


def round_half_even(x: str | Column, decimals: int = 2) -> Column:
    """NumPy-style rounding of a double: ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** decimals)
    return F.rint(col(x) * scale) / scale


def conditional_pivot(key: str | Column, values: Sequence[str], value: str | Column,
                      agg=F.max, names: Sequence[str] | None = None) -> list[Column]:
    """One aggregate column per key value - a pivot with a fixed value list."""
    names = names or values
    return [agg(F.when(col(key) == F.lit(v), col(value))).alias(n) for v, n in zip(values, names)]
