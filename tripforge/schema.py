"""The trip data model: header names, raw and typed schemas, and the schema check.

A trip extract is a headed CSV file with nine columns. The header names carry
spaces and mixed case, and "End" comes before "Start". The typed table keeps
those names; reports and job results use the snake_case form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RENTAL_ID = "Rental Id"
DURATION = "Duration"
BIKE_ID = "Bike Id"
END_DATE = "End Date"
END_STATION_ID = "EndStation Id"
END_STATION_NAME = "EndStation Name"
START_DATE = "Start Date"
START_STATION_ID = "StartStation Id"
START_STATION_NAME = "StartStation Name"

# Header of a trip extract file, in file order.
HEADER = [
    RENTAL_ID,
    DURATION,
    BIKE_ID,
    END_DATE,
    END_STATION_ID,
    END_STATION_NAME,
    START_DATE,
    START_STATION_ID,
    START_STATION_NAME,
]

ID_COLUMNS = [RENTAL_ID, BIKE_ID, END_STATION_ID, START_STATION_ID]
DATE_COLUMNS = [END_DATE, START_DATE]
NAME_COLUMNS = [END_STATION_NAME, START_STATION_NAME]

_TYPES: dict[str, DataType] = {
    RENTAL_ID: IntegerType(),
    DURATION: DoubleType(),
    BIKE_ID: IntegerType(),
    END_DATE: TimestampType(),
    END_STATION_ID: IntegerType(),
    END_STATION_NAME: StringType(),
    START_DATE: TimestampType(),
    START_STATION_ID: IntegerType(),
    START_STATION_NAME: StringType(),
}

# Typed trip schema: header names, header order, every field nullable.
TRIP_SCHEMA = StructType([StructField(name, _TYPES[name], True) for name in HEADER])

# The same nine names as text, as the CSV reader sees them before typing.
RAW_SCHEMA = StructType([StructField(name, StringType(), True) for name in HEADER])


def snake_name(header_name: str) -> str:
    """`EndStation Name` -> `endstation_name`: lower case, blanks to underscores."""
    return header_name.lower().replace(" ", "_")


SNAKE = [snake_name(name) for name in HEADER]


def to_snake(df: DataFrame) -> DataFrame:
    """Rename header-named trip columns to their snake_case report names."""
    return df.select([F.col(f"`{c}`").alias(snake_name(c)) if c in _TYPES else F.col(f"`{c}`") for c in df.columns])


def from_snake(df: DataFrame) -> DataFrame:
    """Rename snake_case trip columns (as in the line tables) to header names."""
    back = {snake_name(h): h for h in HEADER}
    return df.select([F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])


class SchemaMismatch(AssertionError):
    """Raised when a dataset's schema differs from the contract it must meet."""


def _field_text(field: StructField) -> str:
    null = "nullable" if field.nullable else "not null"
    return f"`{field.name}` {field.dataType.simpleString()} {null}"


def schema_difference(actual: StructType, expected: StructType = TRIP_SCHEMA) -> str | None:
    """Describe the first field where `actual` differs from `expected`, or None.

    Names compare case-sensitively; order, type and nullability all count.
    """
    for i in range(max(len(actual.fields), len(expected.fields))):
        have = actual.fields[i] if i < len(actual.fields) else None
        want = expected.fields[i] if i < len(expected.fields) else None
        if have is None:
            return f"position {i}: missing, expected {_field_text(want)}"
        if want is None:
            return f"position {i}: unexpected extra field {_field_text(have)}"
        if have.name != want.name:
            return f"position {i}: name `{have.name}`, expected `{want.name}`"
        if have.dataType != want.dataType:
            return (
                f"position {i} `{have.name}`: type {have.dataType.simpleString()}, "
                f"expected {want.dataType.simpleString()}"
            )
        if have.nullable != want.nullable:
            return f"position {i} `{have.name}`: nullable {have.nullable}, expected {want.nullable}"
    return None


def named_type_difference(actual: list[tuple[str, str, bool]], expected: StructType = TRIP_SCHEMA) -> str | None:
    """Like `schema_difference`, for (name, Spark SQL type name, nullable) of each column.

    Needs no JVM, so it also runs inside Python tasks on executors.
    """
    for i in range(max(len(actual), len(expected.fields))):
        have = actual[i] if i < len(actual) else None
        want = expected.fields[i] if i < len(expected.fields) else None
        if have is None:
            return f"position {i}: missing, expected {_field_text(want)}"
        if want is None:
            return f"position {i}: unexpected extra field `{have[0]}` {have[1]}"
        if have[0] != want.name:
            return f"position {i}: name `{have[0]}`, expected `{want.name}`"
        if have[1] != want.dataType.simpleString():
            return f"position {i} `{have[0]}`: type {have[1]}, expected {want.dataType.simpleString()}"
        if have[2] != want.nullable:
            return f"position {i} `{have[0]}`: nullable {have[2]}, expected {want.nullable}"
    return None


def assert_schema(df: DataFrame, expected: StructType = TRIP_SCHEMA) -> DataFrame:
    """Return `df` unchanged if its schema equals `expected`, else raise.

    Only the schema is compared, so this costs no Spark job.
    """
    difference = schema_difference(df.schema, expected)
    if difference is not None:
        raise SchemaMismatch(f"schema differs from the trip contract: {difference}")
    return df
