"""Id text to integers, strictly.

An id text is accepted only when it is an optional ``+`` or ``-`` followed by
ASCII digits and the value fits the target type. Padded, decimal, empty,
scientific or too large texts are rejected, unlike Spark's own cast, which
trims spaces. Every function here is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, type_name: str = "long") -> Column:
    """The integer value of strict integer text, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def is_long_text(c: Column | str) -> Column:
    """True when the text is a signed 64-bit integer; never null."""
    return parse_integer(c, "long").isNotNull()


def long_or_zero(c: Column | str) -> Column:
    """The 64-bit value of strict integer text; 0 for anything else."""
    return F.coalesce(parse_integer(c, "long"), F.lit(0).cast("long"))


def long_or_fail(c: Column | str, label: str) -> Column:
    """The 64-bit value; null text stays null, any other bad text fails the job."""
    c = _col(c)
    parsed = parse_integer(c, "long")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a 64-bit integer in {label}: "), c)),
    ).otherwise(parsed)
