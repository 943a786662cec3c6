"""Keep-one-row-per-key rules expressed as aggregations.

"Keep the last line per key" is an aggregation of ``max(struct(order, row))``
rather than a ``row_number`` window: the aggregate is combined map-side before
the shuffle, so a key that holds a large share of the rows is reduced to one
row per input partition instead of being sorted whole inside one task. The
order columns decide the winner completely, so the result does not depend on
partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], then: Sequence[str] = (),
                  few: bool = False) -> DataFrame:
    """One row per ``keys`` group: the row whose ``order`` values are greatest.

    ``order`` is compared left to right, then the columns named in ``then``. Null
    key parts form a group of their own. All columns of ``df`` are returned unchanged, in their original order.
    Keys and columns of ``then`` are shuffled once, not again with the row.

    ``few`` says that no key holds more than a small share of the rows. Combining before the shuffle would then
    sort almost all rows only to send them on, so rows are brought together by key first and sorted once.
    """
    columns = df.columns
    packed_columns = [*then, *(c for c in columns if c not in keys and c not in then)]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*packed_columns).alias("_row"),
    )
    return (
        (df.repartition(*keys) if few else df).groupBy(*keys)
        .agg(F.max(packed).alias("_best"))
        .select(*[F.col(c if c in keys else f"_best._row.{c}").alias(c) for c in columns])
    )
