"""Column expressions that turn exported text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same whether ANSI mode is on or off: bad text
becomes NULL, or raises only when ``strict`` asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounded by any number of spaces.
PLAIN_NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
NAN_PATTERN = r"^ *NaN *\z"

# Layout of the export's order and shipping times, e.g. 3/4/2015 20:48.
ORDER_TIME_FORMAT = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(_col(c))


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def lenient_double(c: Column | str, strict: bool = False) -> Column:
    """Text -> double. Plain decimals give their value, 'NaN' gives NaN, anything else NULL."""
    text = _col(c)
    number = F.when(text.rlike(PLAIN_NUMBER_PATTERN), F.trim(text).try_cast("double")).when(
        text.rlike(NAN_PATTERN), F.lit(float("nan"))
    )
    if strict:
        number = F.when(text.isNotNull() & number.isNull(), _fail("not a number: ", text)).otherwise(number)
    return number.cast("double")


def lenient_int(c: Column | str, strict: bool = False) -> Column:
    """Text -> int, truncating any fraction toward zero ('2.5' -> 2). 'NaN' and bad text give NULL."""
    text = _col(c)
    value = F.when(text.rlike(PLAIN_NUMBER_PATTERN), F.trim(text).try_cast("double"))
    number = value.try_cast("int")
    if strict:
        number = F.when(text.isNotNull() & number.isNull(), _fail("not an integer: ", text)).otherwise(number)
    return number


def parse_order_time(c: Column | str, fmt: str = ORDER_TIME_FORMAT, strict: bool = False) -> Column:
    """Text in the export's time layout -> wall-clock TIMESTAMP_NTZ, NULL when it does not fit.

    ``try_to_timestamp`` decides whether the text fits (it never raises), and
    ``to_timestamp_ntz`` then reads it without any zone, so a time that falls in
    a daylight-saving gap keeps its wall-clock value.  Typed timestamps pass
    through unchanged.
    """
    text = _col(c)
    # A year of more than four digits, or before year 0, is written with a sign; the export has none.
    signed = text.cast("string").rlike(r"(^|/)[+-]")
    fits = F.try_to_timestamp(text, F.lit(fmt)).isNotNull() & ~signed
    parsed = F.when(fits, F.to_timestamp_ntz(text, F.lit(fmt)))
    if strict:
        parsed = F.when(text.isNotNull() & ~fits, _fail("not an order time: ", text)).otherwise(parsed)
    return parsed
