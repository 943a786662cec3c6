"""The trie of conversation prefixes: where conversations share their first turns, and what sharing them saves.

Most turns lie in tails that only one conversation has. A count-min sketch of prefix digests finds them: it never counts
too low, so a prefix that it counts once is in one conversation, as are all longer ones. The nodes of such tails are
made from the conversation alone. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.plans.workspace import written_once

# Counters per row of the sketch for each prefix, and at most; beyond that it proves fewer tails, and the result stays exact.
COUNTERS_PER_PREFIX = 8
MAX_COUNTERS = 1 << 25
NODE = ["depth", "a", "b"]
# Conversations whose ids are joined at once.
ID_RANGE = 1_024


class PrefixTrie(NamedTuple):
    """``nodes`` and ``endings`` of a trie; both name a node by the columns ``depth``, ``a`` and ``b``."""

    nodes: DataFrame
    endings: DataFrame


def _prefixes(conversations: DataFrame) -> DataFrame:
    """Every conversation's prefixes from the empty one on, with a 128-bit digest of each and of the one before.

    A digest is the exclusive or of hashes of the turns and their places, so it is a running aggregate.
    """
    root = F.array(F.struct(F.lit("").alias("role"), F.lit("").alias("text")))
    turn = F.col("turn")
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.size("turns").alias("n_turns"), F.posexplode(F.concat(root, "turns")).alias("depth", "turn")).select(
        "conv_id", "n_turns", "depth", F.octet_length(turn["text"]).cast("long").alias("bytes"),
        *[F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64(F.lit(seed), "depth", turn["role"], turn["text"])).alias(f"turn_{name}")
          for seed, name in enumerate("ab")])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digests = turns.withColumns({name: F.bit_xor(f"turn_{name}").over(so_far) for name in "ab"})
    return digests.select("conv_id", "n_turns", "bytes", *NODE,
                          *[F.col(name).bitwiseXOR(F.col(f"turn_{name}")).alias(f"parent_{name}") for name in "ab"])


def _with_tails(prefixes: DataFrame) -> DataFrame:
    """Adds ``tail``, the least depth at which the sketch proves that a conversation is alone (null if it does nowhere)."""
    counters = 1 << 10
    while counters < min(COUNTERS_PER_PREFIX * prefixes.count(), MAX_COUNTERS):
        counters *= 2
    buckets = [F.pmod(F.col("a"), F.lit(counters)), F.pmod(F.col("b"), F.lit(counters)) + counters]
    several = prefixes.select(F.explode(F.array(*buckets)).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # One bit per counter, 64 to a row: at most 2 * MAX_COUNTERS / 64 rows.
    sketch = several.groupBy(F.expr("bucket div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bucket % 64 as int))")).alias("bits")).checkpoint()
    rows = prefixes
    for i, bucket in enumerate(buckets):
        rows = (rows.withColumn("bucket", bucket).withColumn("word", F.expr("bucket div 64"))
                .join(F.broadcast(sketch), "word", "left")
                .withColumn(f"several_{i}", F.coalesce(F.getbit("bits", F.expr("cast(bucket % 64 as int)")), F.lit(0)) == 1)
                .drop("word", "bits", "bucket"))
    alone = F.when(~(F.col("several_0") & F.col("several_1")), F.col("depth"))
    return rows.withColumn("tail", F.min(alone).over(Window.partitionBy("conv_id"))).drop("several_0", "several_1")


def prefix_trie(conversations: DataFrame) -> PrefixTrie:
    """The trie of all conversations, given as ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``.

    ``conv_id`` is an integer and unique; rows without one are left out. Turns are equal if role and text are; neither is null.
    ``nodes`` has one row per different sequence of first turns, the empty one included: ``conv_id`` (the smallest conversation
    that starts with it), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that start with it), ``n_children``, ``n_leaves``
    (childless nodes below it or itself) and ``saved_bytes`` (text that need not be read again below it, itself included, if
    every node is read once). ``endings`` has one row per conversation, with the node at which it ends.
    """
    rows = written_once(_with_tails(written_once(_prefixes(conversations))))
    in_tail = F.coalesce(F.col("depth") >= F.col("tail"), F.lit(False))
    shared, tails = rows.where(~in_tail), rows.where(in_tail)
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]

    groups = written_once(shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b")))
    children = groups.where("depth > 0").select(parent).unionAll(tails.where("depth = tail and depth > 0").select(parent)).groupBy(
        *NODE).agg(F.count("*").alias("n_children"))
    # What a node adds to all above it is handed to its smallest conversation, which passes it up along its own prefixes.
    own = groups.join(children, NODE, "left").select(
        "conv_id", "depth", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    handed = shared.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, "n_children",
        (F.sum(F.coalesce("leaves", F.lit(0))).over(below) + F.col("tail").isNotNull().cast("long")).alias("leaves"),
        F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"))
    sums = handed.groupBy(*NODE).agg(F.max("n_children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
                                     F.sum("saved").alias("saved_bytes"))
    nodes = groups.join(sums, NODE).select(
        "conv_id", *NODE, "parent_a", "parent_b", "n_convs", "n_children", "n_leaves", "saved_bytes")
    alone = tails.select("conv_id", *NODE, "parent_a", "parent_b", F.lit(1).alias("n_convs"),
                         (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_bytes"),
                         F.when(F.col("depth") > F.col("tail"), F.col("conv_id")).alias("parent_conv_id"))
    # Nodes further down a tail have their own conversation for parent; the others look theirs up.
    lookup = nodes.unionByName(alone.where("parent_conv_id is null").drop("parent_conv_id"))
    above = groups.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                          F.col("conv_id").alias("parent_conv_id"))
    found = lookup.join(above, ["depth", "parent_a", "parent_b"], "left")
    every = found.unionByName(alone.where("parent_conv_id is not null"))
    return PrefixTrie(
        every.select("conv_id", *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
        rows.where("depth = n_turns").select("conv_id", *NODE))


def ending_digests(endings: DataFrame) -> DataFrame:
    """Per node, the SHA-256 (lower-case hex) of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in parallel by ranges first; a task then hashes a node's ranges one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=digest.hexdigest())], schema)

        schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            finished = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    finished.append(done())
                node, digest = key, hashlib.sha256(ids.encode())
            yield from pa.Table.from_batches(finished, schema).combine_chunks().to_batches()
        if node:
            yield done()

    ranges = endings.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("id_range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "id_range")
    return ordered.mapInArrow(run, "depth int, a long, b long, ends_sha256 string")
