"""Typing of raw trip text: the casts and date parsing of the conversion job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.parsing import (
    decimal_value,
    finite,
    parse_fixed,
    parse_trimmed_day_first,
    to_double,
    to_int32,
    trim_blanks,
)
from tripforge.schema import (
    DATE_COLUMNS,
    DURATION,
    HEADER,
    ID_COLUMNS,
    NAME_COLUMNS,
    from_snake,
)

DateParser = Callable[[Column], Column]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def cast_columns(raw: DataFrame) -> DataFrame:
    """Cast ids to int and Duration to double in place; names and dates stay text.

    One projection over the input, no row dropped; bad text gives NULL.
    """
    casts: dict[str, Column] = {name: to_int32(_c(name)) for name in ID_COLUMNS}
    casts[DURATION] = to_double(_c(DURATION))
    for name in NAME_COLUMNS:
        casts[name] = _c(name).cast("string")
    return raw.withColumns(casts)


def type_trips(
    raw: DataFrame,
    date_parser: DateParser | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Turn raw trip text (header-named string columns) into the typed trip table.

    Ids become 32-bit integers, Duration a double and both dates wall-clock
    timestamps; names are kept exactly. Columns come out in header order,
    followed by the `keep` columns.

    The work is done in steps (trim, then read, then range checks), each a
    projection that refers to the previous one's columns, so each trimmed
    text is computed once per row and reused by the checks that follow
    (the optimizer keeps non-trivial expressions from being copied into
    every place that uses them).
    """
    trimmed = {f"__t{i}": trim_blanks(_c(name)) for i, name in enumerate(HEADER) if name not in NAME_COLUMNS}
    step1 = raw.select(*[_c(c) for c in raw.columns], *[v.alias(k) for k, v in trimmed.items()])
    values: dict[str, Column] = {}
    for i, name in enumerate(HEADER):
        t = F.col(f"__t{i}")
        if name in ID_COLUMNS or name == DURATION:
            values[f"__v{i}"] = decimal_value(t)
        elif name in DATE_COLUMNS:
            values[f"__v{i}"] = date_parser(_c(name)) if date_parser is not None else parse_trimmed_day_first(t)
    step2 = step1.select(*[_c(c) for c in raw.columns], *[v.alias(k) for k, v in values.items()])
    out: list[Column] = []
    for i, name in enumerate(HEADER):
        if name in ID_COLUMNS:
            out.append(F.col(f"__v{i}").try_cast("int").alias(name))
        elif name == DURATION:
            out.append(finite(F.col(f"__v{i}")).alias(name))
        elif name in DATE_COLUMNS:
            out.append(F.col(f"__v{i}").alias(name))
        else:
            out.append(_c(name).cast("string").alias(name))
    return step2.select(*out, *[_c(k) for k in keep])


def fixed_format_dates(c: Column) -> Column:
    """Date parser of the trial conversion: one zero-padded minute format."""
    return parse_fixed(c)
