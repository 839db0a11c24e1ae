"""Creation-date readings as Spark column expressions.

Dates in the posts data are text in ``yyyy-MM-dd'T'HH:mm:ss.SSS`` without a
zone and are meant as UTC. A date is *valid* only when the text has exactly
that shape and names a real instant; everything else (null, blank, junk,
month 13, day 32, hour 24, a missing fraction, a zone suffix, padding) is
either *missing* (null or only white space) or *malformed*.

All readings are built from built-in expressions so they stay inside
whole-stage code generation and never depend on the session time zone: a
literal ``Z`` is appended before parsing, which pins the text to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout, as a Java regex and as a datetime pattern.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Blank in the sense of "null, empty or only white space" (Java's notion of
# white space, so tabs and line breaks count as well).
_NOT_BLANK = r"\P{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text; never null."""
    c = _col(c)
    return F.coalesce(~c.rlike(_NOT_BLANK), F.lit(True))


def not_blank(c: Column | str) -> Column:
    """True when the text has at least one non-white-space character."""
    return ~is_blank(c)


def parse_instant(c: Column | str) -> Column:
    """The UTC timestamp of a valid date, else null.

    Project this once and derive seconds and milliseconds from the result
    when a row needs both readings.
    """
    return _instant(_col(c))


def _instant(c: Column) -> Column:
    # Shape check first: the datetime parser alone tolerates some near misses.
    return F.when(
        c.rlike(DATE_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(DATE_PATTERN)),
    )


def is_valid_date(c: Column | str) -> Column:
    """True when the text is a valid UTC date in the accepted layout; never null."""
    return _instant(_col(c)).isNotNull()


def epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds of a valid date, else null."""
    return F.unix_millis(_instant(_col(c)))


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds (rounded down) of a valid date, else null."""
    return F.unix_seconds(_instant(_col(c)))


def epoch_millis_or_zero(c: Column | str) -> Column:
    """Epoch milliseconds of a valid date; 0 (1970-01-01) for anything else."""
    return F.coalesce(epoch_millis(c), F.lit(0).cast("long"))


def date_status(c: Column | str) -> Column:
    """'valid', 'missing' (null or blank) or 'malformed'."""
    c = _col(c)
    return (
        F.when(is_blank(c), F.lit("missing"))
        .when(is_valid_date(c), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def epoch_time(c: Column | str, unit: str, on_missing: str, on_malformed: str) -> Column:
    """A creation date as an integer time in ``unit`` ('seconds' or 'millis').

    ``on_missing`` and ``on_malformed`` say what a blank or a malformed date
    becomes: ``"drop"`` gives null (the caller filters the row out) and
    ``"zero"`` gives epoch 0.
    """
    if unit not in ("seconds", "millis"):
        raise ValueError(f"unknown time unit {unit!r}")
    for name, value in (("on_missing", on_missing), ("on_malformed", on_malformed)):
        if value not in ("drop", "zero"):
            raise ValueError(f"{name} must be 'drop' or 'zero', not {value!r}")
    c = _col(c)
    valid = epoch_seconds(c) if unit == "seconds" else epoch_millis(c)
    zero = F.lit(0).cast("long")
    null = F.lit(None).cast("long")
    if on_missing == on_malformed:
        # Blank text is never a valid date, so no blank test is needed.
        return valid if on_missing == "drop" else F.coalesce(valid, zero)
    return (
        F.when(is_blank(c), zero if on_missing == "zero" else null)
        .otherwise(F.coalesce(valid, zero) if on_malformed == "zero" else valid)
    )
