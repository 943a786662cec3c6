"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tables with up to so many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 400_000


def hint(rows: DataFrame, at_most: int) -> DataFrame:
    """``rows`` with a broadcast hint if ``at_most``, which bounds their number, is small."""
    return F.broadcast(rows) if at_most <= BROADCAST_ROWS else rows


def settled(rows: DataFrame, at_most: int = 1 << 40) -> tuple[DataFrame, int]:
    """``rows`` written to the checkpoint folder and read again, and their number.

    Uses no more partitions than the rows fill; ``at_most`` bounds their number beforehand, if known.
    """
    rows = rows.coalesce(_partitions(at_most)).checkpoint()
    n = rows.count()
    return rows.coalesce(_partitions(n)), n


def _partitions(n: int) -> int:
    return min(8 + n // 20_000, 1 << 20)


def _star(pairs: DataFrame, at_most: int) -> DataFrame:
    """Each row of (hub, leaf) with the smallest value in the hub's neighbourhood, the hub included."""
    lowest = pairs.groupBy("hub").agg(F.min("leaf").alias("lowest"))
    return pairs.join(hint(lowest, at_most), "hub").withColumn("lowest", F.least("hub", "lowest"))


def connected_components(links: DataFrame, at_most: int = 1 << 40) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeated links
    and links of an id to itself make no difference, and rows with a null are
    skipped. Ids without a link to another id are not in the result. ``at_most`` bounds the
    number of links, if known.

    Alternates the large-star and small-star steps, which hang every id on ever
    smaller neighbours until each component is one star around its smallest id.
    Each step combines a hub's links before the shuffle, so a hub with very many
    links does not gather in one task.
    """
    parents, n = settled(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
                         .distinct(), at_most)
    seen = None
    while True:
        state = n, parents.agg(F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()[0]
        if state == seen:
            return parents
        seen = state
        both = (parents.select(F.col("id").alias("hub"), F.col("component").alias("leaf"))
                .unionAll(parents.select(F.col("component").alias("hub"), F.col("id").alias("leaf"))))
        large = (_star(both, 2 * n).where("leaf > hub")
                 .select(F.col("leaf").alias("hub"), F.col("lowest").alias("leaf")).distinct())
        small = _star(large, 2 * n)
        parents, n = settled(small.select(F.explode(F.array("hub", "leaf")).alias("id"), F.col("lowest").alias("component"))
                             .where("id != component").distinct(), 2 * n)
