"""Removal of long byte strings that occur more than once in a corpus, over a distributed sparse suffix array.

Sorting the suffix at every byte would shuffle the corpus hundreds of times over. Suffixes are therefore
taken in runs: all places whose next ``length`` bytes have their smallest gram hash at the same byte form one
run, and equal strings have equal runs around them. A run is compared by two tokens, the gram and the whole
string it spans. Equal runs are repeated throughout. Only runs that share a gram but not the string, which lie
at the edges of repeated passages, are taken apart and compared place by place.

Both comparisons sort suffixes by their tokens: sampled splitters deal them to tasks by range, each task sorts
its own by one token after the other and compares neighbours, and groups that reach across a boundary are
settled by a table with two rows per task. The order ends with the suffix's own place, so a string that is in very
many documents spreads over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.words import BYTE_VALUES, _powers_to, chunks, mix, text_bytes
from carbonlake.plans.workspace import shared_dir, written_once

# Places whose strings are hashed at once, which bounds a task's memory for texts of any length.
BLOCK = 1 << 21
SUFFIX = "document long, start int, places int, gram long, string long"


class _Hashes:
    """Hashes of any byte strings within ``data``."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _smallest(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``width`` values, the smallest and its first place."""
    places, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        later = values[step:] < values[:-step]
        places = np.where(later, places[step:], places[:-step])
        values = np.where(later, values[step:], values[:-step])
        reach += step
    return values, places


def _runs(length: int, gram: int):
    """Runs of places with at least ``length`` bytes after them in their document."""
    def of_block(offsets: np.ndarray, data: np.ndarray, begin: int) -> list[np.ndarray]:
        block = data[begin:begin + BLOCK + length - 1]
        hashes = _Hashes(block)
        at = np.arange(len(block) - gram + 1)
        grams, anchors = _smallest(hashes.of(at, at + gram), length - gram + 1)
        start = np.arange(len(anchors)) + begin
        document = np.searchsorted(offsets, start, side="right") - 1
        whole = start + length <= offsets[document + 1]
        opens, closes = whole.copy(), whole.copy()
        same = (anchors[1:] == anchors[:-1]) & (document[1:] == document[:-1])
        opens[1:] &= ~(same & whole[:-1])
        closes[:-1] &= ~(same & whole[1:])
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        strings = hashes.of(first, last + length)
        return [document[first], start[first] - offsets[document[first]], last - first + 1, grams[first].view(np.int64), strings.view(np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                offsets, data = text_bytes(part["text"])
                keys = part["document"].to_numpy()
                for begin in range(0, len(data) - length + 1, BLOCK):
                    document, start, places, grams, strings = of_block(offsets, data, begin)
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (keys[document], start.astype(np.int32), places.astype(np.int32), grams, strings))],
                        ["document", "start", "places", "gram", "string"])

    return run


def _places(length: int):
    """Every place of the given runs as a run of its own, with the string of ``length`` bytes that starts there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                offsets, data = text_bytes(part["text"])
                lists = part["runs"]
                runs = lists.flatten()
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                start, places, gram, open_ = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                each = np.repeat(np.arange(len(start)), places)
                at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(places) - places, places)
                begin = offsets[text[each]] + at
                strings = _Hashes(data).of(begin, begin + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (part["document"].to_numpy()[text[each]], at.astype(np.int32), np.ones(len(at), np.int32),
                                     gram[each], strings, open_[each]))],
                    ["document", "start", "places", "gram", "string", "open"])

    return run


def _multikey_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order by ``first``; only where that is equal, ``second`` is looked at."""
    order = np.argsort(first)
    equal = first[order][1:] == first[order][:-1]
    tied = np.zeros(len(order), bool)
    tied[1:] |= equal
    tied[:-1] |= equal
    rows = order[tied]
    order[tied] = rows[np.lexsort((second[rows], first[rows]))]
    return order


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a task's suffixes and tell which have a copy, and which share a gram with other strings.

    ``edge`` marks suffixes with the first or last gram, ``cut`` those with the first or last string: only they can
    have more equals in other tasks. Other suffixes that share nothing are left out.
    """
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not table:
        return
    gram, string = (table[c].to_numpy() for c in ("gram", "string"))
    order = _multikey_order(gram, string)
    gram, string = gram[order], string[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])
    new_string = new_gram | np.append(True, string[1:] != string[:-1])
    grams, strings = np.cumsum(new_gram) - 1, np.cumsum(new_string) - 1
    copied = np.bincount(strings)[strings] > 1
    mixed = np.bincount(grams[new_string])[grams] > 1
    edge = (grams == 0) | (grams == grams[-1])
    cut = (strings == 0) | (strings == strings[-1])
    of_interest = copied | mixed | edge
    rows = table.take(order[of_interest])
    for name, flags in (("first", new_string), ("copied", copied), ("mixed", mixed), ("edge", edge), ("cut", cut)):
        rows = rows.append_column(name, pa.array(flags[of_interest]))
    yield from rows.to_batches()


def _compared(suffixes: DataFrame) -> DataFrame:
    """Suffixes with a copy (``copied``) or with a gram that other strings have too (``mixed``); ``first`` is true for one of each string.

    A string that spans tasks has one first suffix in each.
    """
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema)
    rows = written_once(suffixes.repartitionByRange("gram", "string", "document", "start").mapInArrow(
        _compare_neighbours, f"{fields}, first boolean, copied boolean, mixed boolean, edge boolean, cut boolean"))
    # At most two grams and two strings of each task are left.
    grams = rows.where("edge").groupBy("gram").agg((F.min("string") != F.max("string")).alias("more_strings"))
    strings = rows.where("cut").groupBy("gram", "string").agg((F.count("*") > 1).alias("more_copies"))
    settled = rows.join(F.broadcast(grams), "gram", "left").join(F.broadcast(strings), ["gram", "string"], "left")
    return settled.select(
        *suffixes.columns, "first", (F.col("copied") | F.coalesce("more_copies", F.lit(False))).alias("copied"),
        (F.col("mixed") | F.coalesce("more_strings", F.lit(False))).alias("mixed")).where("copied or mixed")


def _cut(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, pieces, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                parts, end, gone = [], 0, []
                for start, places in sorted((s["start"], s["places"]) for s in spans.as_py() or ()):
                    stop = start + places - 1 + length
                    if gone and start <= end:
                        end = gone[-1][1] = max(end, stop)
                    else:
                        parts.append(data[end:start])
                        gone.append([start, stop])
                        end = stop
                parts.append(data[end:])
                kept.append(b"".join(parts))
                pieces.append([{"start": a, "end": b} for a, b in gone])
                removed.append(sum(b - a for a, b in gone))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(pieces, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    both = texts.join(spans, "document", "left").select("doc_id", "text", "spans")
    doc_id = both.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(run, f"doc_id {doc_id}, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")


def _document(doc_id: str, text: str) -> Column:
    """A key of a document that is the same for documents equal in id and text, which lose the same strings."""
    return F.xxhash64(F.lit(1), doc_id, text)


def without_repeats(documents: DataFrame, length: int = 400, gram: int | None = None) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes found anywhere else too.

    Takes ``doc_id`` and ``text``; other columns are ignored. Strings lie within one document, and a second place in
    the same document counts, also if the two overlap. All are judged on the texts as given. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (spans of bytes, in order) and ``kept`` (the other bytes, which
    need not be valid UTF-8, as a character can be cut). A null text is empty. Ids may be null or repeated.

    ``gram`` is the number of bytes that runs are found by, and makes no difference to the result. Longer ones give
    more runs, shorter ones more runs to take apart.
    """
    gram = gram or max(1, length * 16 // 25)
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text", _document("doc_id", "text").alias("document"))
    runs = _compared(written_once(texts.select("document", "text").where(F.octet_length("text") >= length).mapInArrow(_runs(length, gram), SUFFIX)))
    runs = written_once(runs)
    # A run without a copy can still hold repeated places; one of each copied string stands by for comparison.
    apart = runs.where("mixed and (first or not copied)").groupBy("document").agg(
        F.collect_list(F.struct("start", "places", "gram", (~F.col("copied")).alias("open"))).alias("runs"))
    places = texts.join(apart, "document").select("document", "text", "runs").mapInArrow(
        _places(length), SUFFIX + ", open boolean")
    repeated = _compared(written_once(places)).where("copied and open")
    span = F.struct("start", "places")
    spans = (runs.where("copied").select("document", span.alias("span")).unionAll(repeated.select("document", span.alias("span")))
             .groupBy("document").agg(F.collect_list("span").alias("spans")))
    return _cut(texts, spans, length)
