"""Interleave sources so that every stretch of the corpus has their target weights.

Each source's text is cut into equal blocks. Block i of a source with weight w may
be placed from slot floor((i - 1) / w) on and must be placed before slot
ceil(i / w). Two parties meet all these deadlines if each block takes the slot in the
middle of its time. More sources are paired in a tree, the lightest first, and each
fork shares out the slots that it gets from the fork above. A block's slot thus follows
from its number and the weights on its way to the root, without a schedule that would
have to be worked out slot by slot, so any number of sources gets its exact weights.
A source is never more than about two blocks away from its share.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
# Stretches that each source is cut into to number its text in parallel.
STRETCH_BITS = 12
# Sources whose weights are within 0.07% of each other take turns in one leaf of the tree.
LEAVES_PER_DOUBLING = 1_000
# The share of a source of weight 0: its first block comes after 10^11 others.
NO_SHARE = 1e-12
# Just off the middle of a block's time, where round weights never put two blocks in one slot.
MIDDLE = 0.5014


def tree_paths(weights: list[float]) -> list[list[float]]:
    """For each leaf, its side's part of every fork from the leaf up to the root; the heavier side's is negative."""
    parts, above = [0.0] * len(weights), [-1] * len(weights)
    heap = [(w, leaf) for leaf, w in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (light, a), (heavy, b) = heapq.heappop(heap), heapq.heappop(heap)
        parts[a] = light / (light + heavy)
        parts[b] = parts[a] - 1
        above[a] = above[b] = len(parts)
        heapq.heappush(heap, (light + heavy, len(parts)))
        parts.append(0.0)
        above.append(-1)
    paths = []
    for node in range(len(weights)):
        path = []
        while above[node] >= 0:
            path.append(parts[node])
            node = above[node]
        paths.append(path)
    return paths


def _slot(number: Column, path: str) -> Column:
    """The slot of a leaf's block with the given number."""
    def up(k: Column, part: Column) -> Column:
        return F.when(part > 0, F.ceil((k + MIDDLE) / part) - 1).otherwise(F.floor((k + 1 - MIDDLE) / -part)).cast("double")

    return F.least(F.aggregate(path, number.cast("double"), up), F.lit(9e18)).cast("long")


def _source_key(source: str) -> Column:
    """Text that tells sources apart; a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _chars() -> Column:
    """Characters of a text; an empty or null one counts as one."""
    return F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")


def flattened_weights(documents: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: a power of each source's characters, which favours small sources."""
    return documents.groupBy("source").agg(F.pow(F.sum(_chars()).cast("double"), F.lit(power)).alias("weight")).checkpoint()


def _turns(sources: DataFrame, weights: DataFrame) -> DataFrame:
    """The leaf of each source: ``key``, ``turn`` among the leaf's ``members``, and ``path`` to the root."""
    weights = weights.select(_source_key("source").alias("key"), F.col("weight").cast("double").alias("weight"))
    least, wrong = weights.agg(F.coalesce(F.min("weight"), F.lit(1.0)), F.count_if(F.expr("weight is null or weight < 0"))).first()
    if wrong:
        raise ValueError("weights must be 0 or more")
    found = sources.join(weights, "key", "left").checkpoint()
    total, others = found.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.count_if(F.isnull("weight"))).first()
    total = (total + (least if others else 0)) or 1.0
    share = F.greatest(F.coalesce("weight", F.lit(least / max(others, 1))) / total, F.lit(NO_SHARE))
    found = found.select("key", share.alias("share")).withColumn("leaf", F.round(F.log2("share") * LEAVES_PER_DOUBLING).cast("int"))
    leaves = found.groupBy("leaf").agg(F.sum("share").alias("share"), F.count("*").alias("members")).orderBy("leaf").toArrow()
    paths = pa.array(tree_paths(leaves["share"].to_pylist()), pa.list_(pa.float64()))
    return (found.withColumn("turn", F.row_number().over(Window.partitionBy("leaf").orderBy("key")) - 1)
            .join(sources.sparkSession.createDataFrame(leaves.drop_columns("share").append_column("path", paths)), "leaf")
            .select("key", "turn", "members", "path"))


def _placed(documents: DataFrame, columns: list[str], weights: DataFrame | dict[str | None, float], block_chars: int) -> DataFrame:
    """``columns`` of the documents in the struct ``row``, with their ``block``, ``slot`` and ``offset``."""
    if isinstance(weights, dict):
        weights = documents.sparkSession.createDataFrame(pa.table(
            {"source": pa.array(weights.keys(), pa.string()), "weight": pa.array(weights.values(), pa.float64())}))
    # With the text, so that documents without an id or with the same one are spread as well.
    order = F.xxhash64("doc_id", "text")
    docs = documents.select(
        F.struct(*columns).alias("row"), _source_key("source").alias("_key"), order.alias("_order"), F.col("doc_id").alias("_id"),
        F.shiftrightunsigned(order, 64 - STRETCH_BITS).alias("_stretch"), _chars().alias("_chars"))
    sums = docs.groupBy("_key", "_stretch").agg(F.sum("_chars").alias("total")).checkpoint()
    before = F.sum("total").over(Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1))
    turns = _turns(sums.select(F.col("_key").alias("key")).distinct(), weights).select(
        F.col("key").alias("_key"), F.col("turn").alias("_turn"), F.col("members").alias("_members"), F.col("path").alias("_path"))
    stretches = sums.select("_key", "_stretch", F.coalesce(before, F.lit(0)).alias("_before")).join(turns, "_key")
    within = Window.partitionBy("_key", "_stretch").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, -1)
    return (docs.withColumn("_start", F.coalesce(F.sum("_chars").over(within), F.lit(0)))
            .join(stretches, ["_key", "_stretch"]).withColumn("_start", F.col("_start") + F.col("_before"))
            .withColumn("_block", F.floor(F.col("_start") / block_chars))
            .select("row", F.col("_block").alias("block"), _slot(F.col("_block") * F.col("_members") + F.col("_turn"), "_path").alias("slot"),
                    (F.col("_start") - F.col("_block") * block_chars).alias("offset")))


def mixing_plan(documents: DataFrame, weights: DataFrame | dict[str | None, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place every document: ``doc_id``, ``source``, ``block``, ``slot`` and ``offset``.

    ``weights`` has one row (``source``, ``weight``) or entry per source. Reading documents
    by (slot, offset) gives the mix. Within a source they come in a random but repeatable
    order. A document belongs to the block in which it starts; an empty or null text counts
    as one character. Sources without a weight share the smallest one; those of weight 0
    come after all others. No document is dropped or repeated, whether its ``doc_id`` is
    null, repeated or unique: once a source has run out, its slots stay empty.
    """
    return _placed(documents, ["doc_id", "source"], weights, block_chars).select("row.*", "block", "slot", "offset")


def mixed(documents: DataFrame, weights: DataFrame | dict[str | None, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents in their mixed order, with their own columns."""
    return _placed(documents, documents.columns, weights, block_chars).orderBy("slot", "offset").select("row.*")
