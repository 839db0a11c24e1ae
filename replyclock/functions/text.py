"""Text helpers for delimited records and printed numbers.

Text records use a tab after the key and U+0001 between the other fields,
the layout of Hadoop-style key/value text output. Field text is cleaned of
those delimiters and of line breaks before it is written, so a record always
reads back as the same fields.

Doubles are printed the way Java prints them (``Double.toString``): the
shortest digits that read back to the same value, at least one digit after
the point, and E notation below 10^-3 and from 10^7 up (``90.25``, ``5.0``,
``1.5778368E9``). Spark's cast to string gives this on JVMs whose
``Double.toString`` is shortest-digit; older JVMs sometimes print an extra
digit, so :func:`java_double_text` checks the JVM once per session and
otherwise formats in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_SEP = "\u0001"
KEY_SEP = "\t"
# Characters that would split a field or a line when the text is read back.
_DELIMITERS = "[\t\u0001\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_delimiters(c: Column | str) -> Column:
    """Replace each tab, U+0001, carriage return and line feed with one space."""
    return F.regexp_replace(_col(c), _DELIMITERS, " ")


def record_field(c: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a record split on tabs and U+0001; null if absent."""
    return F.get(F.split(_col(c), "[\t\u0001]"), index)


def _java_text_formatter():
    """Build the formatter as a closure.

    Python workers receive it by value, so they need nothing from this
    package on their path; only the standard library is used inside.
    """
    import math

    def shortest_java_text(x: float | None) -> str | None:
        """Java's ``Double.toString`` text with shortest round-trip digits."""
        if x is None:
            return None
        if math.isnan(x):
            return "NaN"
        if math.isinf(x):
            return "Infinity" if x > 0 else "-Infinity"
        if x == 0:
            return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
        sign = "-" if x < 0 else ""
        text = repr(abs(x))  # Python's repr gives the shortest round-trip digits
        mantissa, _, exp_text = text.partition("e")
        exponent = int(exp_text) if exp_text else 0
        whole, _, fraction = mantissa.partition(".")
        digits = whole + fraction
        point = len(whole) + exponent  # value = 0.<digits> * 10**point
        stripped = digits.lstrip("0")
        point -= len(digits) - len(stripped)
        digits = stripped.rstrip("0")
        if 1e-3 <= abs(x) < 1e7:
            if point <= 0:
                body = "0." + "0" * (-point) + digits
            elif point >= len(digits):
                body = digits + "0" * (point - len(digits)) + ".0"
            else:
                body = digits[:point] + "." + digits[point:]
        else:
            body = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
        return sign + body

    return shortest_java_text


shortest_java_text = _java_text_formatter()


def _java_text_udf():
    fmt = shortest_java_text

    @F.pandas_udf(T.StringType())
    def java_text(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else fmt(float(v)))

    return java_text


# Per Spark application: does the JVM's cast already print shortest digits?
_JVM_PRINTS_SHORTEST: dict[str, bool] = {}


def jvm_prints_shortest(spark: SparkSession) -> bool:
    """Check once per application that the JVM's double text is shortest-digit."""
    key = spark.sparkContext.applicationId
    if key not in _JVM_PRINTS_SHORTEST:
        probes = [1.0e23, 2.0e-3, 1.0e7, 9.999999999999999e22, 5.0e-324]
        row = spark.range(1).select(
            *[F.lit(p).cast("double").cast("string").alias(f"p{i}") for i, p in enumerate(probes)]
        ).first()
        _JVM_PRINTS_SHORTEST[key] = all(row[i] == shortest_java_text(p) for i, p in enumerate(probes))
    return _JVM_PRINTS_SHORTEST[key]


def java_double_text(c: Column | str, method: str = "auto") -> Column:
    """A double column printed as Java prints it.

    ``method`` is ``"jvm"`` (Spark's cast), ``"python"`` (the pandas UDF) or
    ``"auto"``, which uses the cast when the running JVM prints shortest
    digits and the UDF otherwise.
    """
    c = _col(c)
    if method == "auto":
        spark = SparkSession.getActiveSession()
        method = "jvm" if spark is not None and jvm_prints_shortest(spark) else "python"
    if method == "jvm":
        return c.cast("double").cast("string")
    if method == "python":
        return _java_text_udf()(c.cast("double"))
    raise ValueError(f"unknown method {method!r}")
