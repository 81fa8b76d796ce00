"""Column expressions used by every layer; all run JVM-side inside whole-stage codegen."""

from starmart.functions.calendar import (
    am_pm,
    date_parts,
    time_bucket,
    time_parts,
    utc_date,
    weekday_name,
)
from starmart.functions.labels import clean_label, fold_text, strip_outer, title_case
from starmart.functions.parsing import (
    NULL_TOKENS,
    null_if_token,
    parse_date,
    parse_decimal,
    parse_time,
    parse_whole,
)

__all__ = [
    "NULL_TOKENS",
    "am_pm",
    "clean_label",
    "date_parts",
    "fold_text",
    "null_if_token",
    "parse_date",
    "parse_decimal",
    "parse_time",
    "parse_whole",
    "strip_outer",
    "time_bucket",
    "time_parts",
    "title_case",
    "utc_date",
    "weekday_name",
]
