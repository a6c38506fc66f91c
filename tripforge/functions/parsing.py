"""Column expressions that turn trip text into numbers and times.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never raises on bad text: a value that does not fit gives
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first formats of the extracts, tried in this order: minutes, then seconds.
DAY_FIRST_FORMATS = ("d/M/yyyy H:mm", "d/M/yyyy H:mm:ss")

# The single zero-padded format of the trial conversion.
FIXED_FORMAT = "dd/MM/yyyy HH:mm"

# A decimal number with optional sign, fraction and exponent, and nothing else.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first date and time: one or two digits for day, month and hour, four for
# the year, two for minutes and seconds, seconds optional.
_MINUTES_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
_SECONDS_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
_FIXED_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"
_MINUTE_PREFIX = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


# White space removed around ids, durations and times: ASCII blanks, the
# information separators, and the Unicode space characters.
BLANKS = (
    " \t\n\r\f\u000b\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (any Unicode blank, not only spaces)."""
    return F.trim(_col(c), F.lit(BLANKS))


def decimal_value(text: Column) -> Column:
    """Already trimmed decimal text as a double, possibly infinite; NULL for other text."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is a finite double, else NULL."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def to_double(c: Column | str) -> Column:
    """Trimmed decimal text as a double; NULL for anything else or an infinite value."""
    return finite(decimal_value(trim_blanks(c)))


def to_int32(c: Column | str) -> Column:
    """Trimmed decimal text truncated toward zero to a 32-bit integer.

    `12.9` gives 12, `-12.9` gives -12, `1e3` gives 1000; non-numbers and values
    outside the 32-bit range give NULL.
    """
    return decimal_value(trim_blanks(c)).try_cast("int")


def parse_day_first(
    c: Column | str,
    formats: tuple[str, ...] = DAY_FIRST_FORMATS,
    minute_prefix: bool = False,
) -> Column:
    """Parse day-first wall-clock text, taking the first format that fits.

    The text is trimmed first and must match as a whole, so trailing text,
    two-digit years and impossible dates give NULL. With `minute_prefix`, only
    the leading `d/M/yyyy H:mm` part is parsed and anything after it is ignored,
    which reproduces a lenient parser that drops seconds.
    """
    return parse_trimmed_day_first(trim_blanks(c), formats, minute_prefix)


def parse_trimmed_day_first(
    text: Column,
    formats: tuple[str, ...] = DAY_FIRST_FORMATS,
    minute_prefix: bool = False,
) -> Column:
    """`parse_day_first` for text that is already trimmed.

    For the default formats the layout is recognised first (with or without
    seconds), so each value goes to the one parser that can read it and no
    parse is attempted on text of another layout.
    """
    if minute_prefix:
        head = F.regexp_extract(text, _MINUTE_PREFIX, 1)
        return F.try_to_timestamp(F.nullif(head, F.lit("")), F.lit(formats[0]))
    if formats == DAY_FIRST_FORMATS:
        return F.when(text.rlike(_MINUTES_TEXT), F.try_to_timestamp(text, F.lit(formats[0]))).when(
            text.rlike(_SECONDS_TEXT), F.try_to_timestamp(text, F.lit(formats[1]))
        )
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def parse_fixed(c: Column | str, fmt: str = FIXED_FORMAT) -> Column:
    """Parse text with one zero-padded format, untrimmed, nothing before or after."""
    parsed = F.try_to_timestamp(_col(c), F.lit(fmt))
    if fmt == FIXED_FORMAT:
        return F.when(_col(c).rlike(_FIXED_TEXT), parsed)
    return parsed


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    return _col(c).isNull() | (trim_blanks(c) == F.lit(""))
