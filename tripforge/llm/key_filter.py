"""A filter of bounded size that keeps rows without a partner out of a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, 8 MB, however many keys there are; with very many, more rows pass.
BITS = 1 << 26


def may_hold(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test for other columns that is true for every value of `key`, and for few others.

    `key` holds well mixed 64-bit hashes, and a hash sets one bit of the filter.
    """
    place = F.col(key).bitwiseAND(F.lit(BITS - 1))
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(BITS >> 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def found(values: pd.Series) -> pd.Series:
        places = values.to_numpy() & (BITS - 1)
        return pd.Series((shared.value[places >> 6] >> (places & 63)) & 1 == 1)

    return F.pandas_udf(found, "boolean")
