"""Column expressions that turn raw log text into typed values.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs the same on one core or a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional surrounding blanks, an optional sign, then digits.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

# An event time: yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c: Column | str) -> Column:
    """True when the text reads as a whole number; False for NULL or anything else."""
    return F.coalesce(_col(c).rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


# Characters a string-to-number cast trims besides the blanks allowed around a whole number.
NON_BLANK_TRIMMED = "[\\x00-\\x08\\x0e-\\x1f\\x7f]"


def whole_number(c: Column | str) -> Column:
    """The text read as a bigint, or NULL when it is not a whole number.

    Leading zeros are allowed (``01066`` is 1066). Values outside the bigint
    range come out NULL; they cannot equal any dictionary key anyway. The
    built-in cast already accepts exactly blanks, a sign and digits, except
    that it also trims control characters, which the guard rejects; this is
    several times cheaper per row than a capturing regular expression.
    """
    c = _col(c)
    return F.when(~c.rlike(NON_BLANK_TRIMMED), c.try_cast("long"))


def event_time(c: Column | str) -> Column:
    """Parse a UTC wall-clock text into a timestamp (an absolute instant).

    Only ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` is accepted; impossible dates and
    times, blanks, other layouts and NULL give NULL. The ``Z`` suffix pins the
    text to UTC whatever the session time zone is.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def event_day(text: Column | str, ts: Column) -> Column:
    """The UTC calendar day of a parsed event time (NULL when it did not parse).

    The day is read from the validated text itself, so it never depends on the
    session time zone.
    """
    return F.when(ts.isNotNull(), F.substring(_col(text), 1, 10).try_cast("date"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch; exact for window comparisons."""
    return F.unix_micros(ts)


def whole_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, sub-second part dropped."""
    return F.unix_seconds(ts)


def minutes_between_whole_seconds(first: Column, last: Column) -> Column:
    """Minutes from ``first`` to ``last`` after cutting both to whole seconds, 6 places."""
    return F.round((whole_epoch_seconds(last) - whole_epoch_seconds(first)) / F.lit(60.0), 6)


def is_label_flag(c: Column | str, value: str) -> Column:
    """True when a churn flag, blanks trimmed, equals ``value`` ('0' or '1')."""
    return F.coalesce(F.trim(_col(c)) == F.lit(value), F.lit(False))
