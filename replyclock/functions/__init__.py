"""Column expressions: date readings, strict id parsing and record text."""

from replyclock.functions.dates import (
    date_status,
    epoch_millis,
    epoch_millis_or_zero,
    epoch_seconds,
    epoch_time,
    is_blank,
    is_valid_date,
    not_blank,
    parse_instant,
)
from replyclock.functions.ids import is_long_text, long_or_fail, long_or_zero, parse_integer
from replyclock.functions.text import (
    FIELD_SEP,
    KEY_SEP,
    clean_delimiters,
    java_double_text,
    record_field,
    shortest_java_text,
)

__all__ = [
    "FIELD_SEP",
    "KEY_SEP",
    "clean_delimiters",
    "date_status",
    "epoch_millis",
    "epoch_millis_or_zero",
    "epoch_seconds",
    "epoch_time",
    "is_blank",
    "is_long_text",
    "is_valid_date",
    "java_double_text",
    "long_or_fail",
    "long_or_zero",
    "not_blank",
    "parse_instant",
    "parse_integer",
    "record_field",
    "shortest_java_text",
]
