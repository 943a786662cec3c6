"""Find benchmark items inside documents.

Windows as long as a benchmark item are laid over each text wherever it shares a
five-word shingle with the item; without a shared shingle the similarity is zero,
so no window is missed. A window and an item each get a SimHash fingerprint of
their words, and a multi-index finds the fingerprints within a radius: cut into
more blocks than half the radius, two such fingerprints differ by one bit at most
in one of the blocks, so an equality join finds them once the items are listed with
every such change of every block. The pairs found are then measured exactly: the
shared weight of their shingles over the weight of all their shingles, a shingle
weighing as often as it occurs.

Equal texts are searched once, and documents are matched by their text, not by
their id, so a null or repeated id hides nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BITS = 64
# Rows that may be broadcast; a larger side is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    """A 64-bit hash of each word in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"[\x09-\x0D\x20]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _shingles(words: str) -> Column:
    """Hashes of the runs of five words; none if there are fewer words."""
    last = F.greatest(F.size(words) - SHINGLE + 1, F.lit(0))
    return F.transform(F.slice(words, 1, last), lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` with a broadcast hint if a count shows that they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each window's words: a bit is set if most words' hashes have it."""
    words = windows.select(*keys, F.explode("words").alias("hash"))
    bits = words.groupBy(*keys).agg(F.count("*").alias("n"), *[F.sum(F.getbit("hash", F.lit(b))).alias(f"b{b}") for b in range(64)])
    value = F.lit(0).cast("long")
    for b in range(64):
        value = value.bitwiseOR(F.when(2 * F.col(f"b{b}") > F.col("n"), F.lit((1 << b) - (1 << 64 if b == 63 else 0))).otherwise(F.lit(0)))
    return bits.select(*keys, value.alias("fingerprint"))


def fingerprint_radius(percent: int) -> int:
    """Bits in which the fingerprints of two texts with that similarity differ at most, but for one pair in 100,000.

    The fewest shingles are lost to changed words when these stand together at one end: then the
    changed share of words is that of shingles. Each bit differs with a chance of the angle
    between the two word vectors over a half turn.
    """
    alike = 2 * percent / (100 + percent)
    chance = math.acos(min(alike, 1)) / math.pi
    return min(math.ceil(BITS * chance + 4.5 * math.sqrt(BITS * chance * (1 - chance))), BITS)


def _blocks(fingerprint: str, count: int, changed: bool) -> Column:
    """The blocks of bits, each with its number; with ``changed``, also every block with one bit turned over."""
    edges = [BITS * k // count for k in range(count + 1)]
    blocks = []
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        block = F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        turned = [0, *(1 << bit for bit in range(b - a))] if changed else [0]
        blocks += [block.bitwiseXOR(F.lit(t)) * BITS + k for t in turned]
    return F.array(*blocks)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _leaking_texts(documents: DataFrame, benchmark: DataFrame, percent: int) -> DataFrame:
    """``text_key``, ``item_key``, ``first_word`` and ``similarity`` of every different text and item that match."""
    items = (benchmark.where("text is not null").select(_text_key(benchmark["text"]).alias("item_key"), "text").dropDuplicates(["item_key"])
             .select("item_key", _words("text").alias("words")).withColumn("length", F.size("words"))
             .where(F.col("length") >= SHINGLE).checkpoint())
    known = items.select("item_key", "length", F.posexplode(_shingles("words")).alias("at", "shingle"))
    texts = documents.where("text is not null").select(_text_key(documents["text"]).alias("text_key"), "text")
    starts = (texts.select("text_key", _words("text").alias("words"))
              .select("text_key", F.posexplode(_shingles("words")).alias("position", "shingle"))
              .join(_small(known), "shingle")
              .select("text_key", "item_key", "length", F.greatest(F.col("position") - F.col("at"), F.lit(0)).alias("start"))
              .distinct().checkpoint())
    window = ["text_key", "length", "start"]
    windows = (texts.join(_small(starts.select("text_key").distinct()), "text_key", "left_semi").dropDuplicates(["text_key"])
               .select("text_key", _words("text").alias("words")).join(starts.select(*window).distinct(), "text_key")
               .select(*window, F.slice("words", F.col("start") + 1, F.col("length")).alias("words")).checkpoint())
    radius = fingerprint_radius(percent)
    count = radius // 2 + 1
    found = (_fingerprints(windows, window).join(starts, window)
             .select(*window, "item_key", "fingerprint", F.explode(_blocks("fingerprint", count, changed=False)).alias("block")))
    sought = (_fingerprints(items, ["item_key"])
              .select("item_key", F.col("fingerprint").alias("sought"), F.explode(_blocks("fingerprint", count, changed=True)).alias("block")))
    pair = [*window, "item_key"]
    near = (found.join(sought, ["item_key", "block"]).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("sought"))) <= radius)
            .select(*pair).distinct().checkpoint())
    sides = (near.join(windows, window).select(*pair, F.explode(_shingles("words")).alias("shingle"), F.lit(1).alias("w"), F.lit(0).alias("i"))
             .unionAll(near.join(items.select("item_key", "words"), "item_key")
                       .select(*pair, F.explode(_shingles("words")).alias("shingle"), F.lit(0).alias("w"), F.lit(1).alias("i"))))
    weights = sides.groupBy(*pair, "shingle").agg(F.sum("w").alias("w"), F.sum("i").alias("i"))
    scored = weights.groupBy(*pair).agg(F.sum(F.least("w", "i")).alias("shared"), F.sum(F.greatest("w", "i")).alias("all"))
    best = F.min(F.struct((-F.col("shared") / F.col("all")).alias("far"), "start"))
    return (scored.where(100 * F.col("shared") >= percent * F.col("all")).groupBy("text_key", "item_key").agg(best.alias("best"))
            .select("text_key", "item_key", F.col("best.start").alias("first_word"), (-F.col("best.far")).alias("similarity")).checkpoint())


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``first_word`` and ``similarity``.

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. Letter case makes no difference. There is one row
    per doc_id and item_id whose best window reaches ``percent`` (on a tie the first), null
    ids counting as one id each. Null texts match nothing, nor do items under five words,
    which are too short to tell a leak from chance.
    """
    matches = _leaking_texts(documents, benchmark, percent)
    docs = documents.select("doc_id", _text_key(documents["text"]).alias("text_key"))
    items = benchmark.select("item_id", _text_key(benchmark["text"]).alias("item_key"))
    best = F.min(F.struct((-F.col("similarity")).alias("far"), "first_word"))
    return (docs.join(_small(matches), "text_key").join(_small(items), "item_key").groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.first_word", (-F.col("best.far")).alias("similarity")))


def decontaminated(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns; a document without a text stays."""
    leaks = _leaking_texts(documents, benchmark, percent).select("text_key").distinct()
    return documents.join(_small(leaks), _text_key(documents["text"]) == leaks["text_key"], "left_anti")
