"""Null tokens and the conversions of raw text to typed values.

Every converter returns NULL for text it does not accept, so that a caller
can count failures as "present before, NULL after" in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import DEC_SQL

# Field values read as missing, matched exactly (case and spaces count).
# These are the default missing-value markers of the pandas CSV reader that
# wrote the original raw table; 'None' is deliberately not among them.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]

# Patterns end in \z: a $ would also accept a line break after the value.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
DATE_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIME_24H = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?\z"
TIME_12H = r"^(?:0?[1-9]|1[0-2]):[0-5][0-9](?::[0-5][0-9])? ?[AaPp][Mm]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL when the text equals a null token exactly, else the text unchanged."""
    col = _col(c)
    return F.when(~col.isin(tokens if tokens is not None else NULL_TOKENS), col)


def parse_decimal(c: Column | str) -> Column:
    """Decimal text (optional sign, digits, optional point and digits) as decimal(28,10)."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(DEC_SQL))


def parse_whole(c: Column | str) -> Column:
    """A decimal without fraction as int: '7' and '7.0' give 7, '7.5' gives NULL."""
    col = _col(c)
    return F.when(col.rlike(WHOLE_TEXT), col.try_cast(DEC_SQL).try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """A date written M/d/yyyy or yyyy-M-d that exists on the calendar."""
    col = _col(c)
    return F.coalesce(
        F.when(col.rlike(DATE_MDY), F.try_to_date(col, "M/d/yyyy")),
        F.when(col.rlike(DATE_YMD), F.try_to_date(col, "yyyy-M-d")),
    )


def parse_time(c: Column | str) -> Column:
    """A clock time as canonical text ``HH:mm:ss``, plus ``.fraction`` when non-zero.

    Accepts ``H:mm``, ``H:mm:ss`` and ``H:mm:ss.f...`` with hours 0-23, and
    ``h:mm[:ss] AM/PM`` with hours 1-12. Anything else gives NULL.

    A filter on the result is moved below the projection and repeats this
    expression. So it stays small: one pattern per form, which checks the
    ranges too, and then the parts by their places in the text.
    """
    col = _col(c)
    length = F.length(col)
    day_text = F.concat(
        F.when(F.substring(col, 2, 1) == ":", "0").otherwise(""),
        F.when(length <= 5, F.concat(col, F.lit(":00")))
        .when(length > 8, F.rtrim(F.rtrim(col, F.lit("0")), F.lit(".")))
        .otherwise(col),
    )
    hour = F.substring_index(col, ":", 1).try_cast("int") % 12 + F.when(F.upper(F.substring(col, -2, 1)) == "P", 12).otherwise(0)
    after_hour = F.instr(col, ":") + 1
    half_day_text = F.concat(
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.when(length >= 9, F.substring(col, after_hour, F.lit(5))).otherwise(
            F.concat(F.substring(col, after_hour, F.lit(2)), F.lit(":00"))
        ),
    )
    return F.when(col.rlike(TIME_24H), day_text).when(col.rlike(TIME_12H), half_day_text)


def with_parsed_time(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with ``target`` = ``parse_time(source)``."""
    return df.withColumn(target, parse_time(source))


def has_fraction(time_text: Column | str) -> Column:
    """True when a canonical time carries fractional seconds."""
    return F.instr(_col(time_text), ".") > 0
