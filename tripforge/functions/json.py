"""JSON expressions: one object per row, and an ordered array of objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wall-clock ISO-8601 text, no zone offset.
ISO_WALL_CLOCK = "yyyy-MM-dd'T'HH:mm:ss"


def row_to_json(df: DataFrame, column: str = "json") -> DataFrame:
    """One JSON object per row, keyed by the exact column names, NULL fields left out."""
    fields = [F.col(f"`{c}`") for c in df.columns]
    return df.select(
        F.to_json(F.struct(*fields), {"timestampFormat": ISO_WALL_CLOCK, "ignoreNullFields": "true"}).alias(column)
    )


def ordered_array_json(df: DataFrame, order_by: str, column: str = "template") -> DataFrame:
    """Fold all rows into one JSON array of objects, ordered by `order_by`.

    The input is a schema description (one row per column), so the array is
    bounded by the number of columns, not by the data.
    """
    obj = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    pairs = F.array_sort(F.collect_list(F.struct(F.col(f"`{order_by}`").alias("k"), obj.alias("v"))))
    return df.agg(F.to_json(F.transform(pairs, lambda p: p["v"])).alias(column))
