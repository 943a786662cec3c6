"""Quality rules on text statistics, with an isolation forest for what fixed limits miss.

The forest's trees split a small random sample of documents at random values of
random statistics until documents stand alone. Odd documents are soon alone, so a
short average path marks them. The longest path that still counts as odd is set
from labelled documents: it may cost at most a given share of the good ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.words import IN_WORD, Words, chunks, mix

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["symbols", "capitals", "word_length"]
TREES, SAMPLE, DEPTH = 200, 128, 7


def _is(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


SYMBOL = _is(b"#*$%&|<>")
CAPITAL = _is(bytes(range(65, 91)))
SMALL = _is(bytes(range(97, 123)))
CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a key occurs elsewhere too, and where it occurs for a second or later time."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    anywhere, later = np.zeros((2, len(keys)), bool)
    anywhere[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return anywhere, later


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the ratios of each text, one row per text."""
    words = Words(texts, lower=False)
    n, data, offsets = words.counts, words.data, words.offsets

    def per_text(mask: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

    chars = per_text((IN_WORD & CHARACTER)[data])
    symbols = per_text(SYMBOL[data])

    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    line_text = np.searchsorted(offsets, starts, side="right") - 1
    worded = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, line_text = starts[worded], ends[worded], line_text[worded]
    _, later = _repeated(mix(words.hash_spans(starts, ends) + line_text.astype(np.uint64)))
    dup_lines = np.bincount(line_text[later], minlength=len(n))

    hashes, text_of = words.hashes, words.text_of
    windows = np.flatnonzero(text_of[2:] == text_of[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    keys = mix(mix(hashes[windows] + text_of[windows].astype(np.uint64)) + mix(hashes[windows + 1]) * np.uint64(3) + mix(hashes[windows + 2]) * np.uint64(5))
    again = windows[_repeated(keys)[0]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    repeats = per_text(covered, words.first)

    some, capitals = np.maximum(n, 1), per_text(CAPITAL[data])
    ratios = [np.minimum(symbols / some, 2), capitals / np.maximum(capitals + per_text(SMALL[data]), 1), np.minimum(chars / some, 20)]
    return np.stack([n, chars, symbols, dup_lines, repeats], 1), np.stack(ratios, 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            counts, ratios = statistics(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *map(pa.array, counts.T.astype(np.int64)), *map(pa.array, ratios.T)], ["doc_id", *COUNTS, *RATIOS])


def average_path(n: np.ndarray) -> np.ndarray:
    """Average path length to a row among ``n`` in a random tree."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, (n == 2) * 1.0)


class IsolationForest:
    """Random trees over rows of numbers, each grown on its own sample of the given rows."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 0):
        random = np.random.default_rng(seed)
        size = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((trees, size), np.int64)
        self.split = np.full((trees, size), np.inf)  # without a split, every row goes left
        self.path = np.zeros((trees, size))
        for tree in range(trees):
            members = {0: rows[random.permutation(len(rows))[:sample]]}
            ended: dict[int, float] = {}
            for node in range(size):
                if node in ended:
                    length = ended[node]
                else:
                    own = members.pop(node)
                    depth = int(np.log2(node + 1))
                    varied = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
                    length = depth + float(average_path(np.array(len(own))))
                    if len(varied) and depth < DEPTH:
                        f = random.choice(varied)
                        value = random.uniform(own[:, f].min(), own[:, f].max())
                        self.feature[tree, node], self.split[tree, node] = f, value
                        members[2 * node + 1], members[2 * node + 2] = own[own[:, f] <= value], own[own[:, f] > value]
                        continue
                self.path[tree, node] = length
                if 2 * node + 2 < size:
                    ended[2 * node + 1] = ended[2 * node + 2] = length
        self.usual = float(average_path(np.array(min(sample, len(rows)))))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; over one half for rows that are isolated sooner than usual."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > split[node])
            total += path[node]
        return 2 ** (-total / len(self.path) / max(self.usual, 1e-9))


def rate_documents(documents: DataFrame, labels: DataFrame, good_share_lost: float = 0.01, sample: int = 20_000) -> DataFrame:
    """Measure every document and say whether it is kept.

    Takes ``doc_id`` and ``text`` of the documents, and ``doc_id`` and ``quality`` (1 good, 0 bad,
    null unknown) of the labels. Returns ``doc_id``, the counts of the fixed rules, ``base_failed``
    (under 50 words, or over half of the words in repeated three-word runs), ``oddity`` (the
    forest's score) and ``kept``. The trees grow on ``sample`` documents picked by a hash of their
    id; the limit on the score is that which ``good_share_lost`` of all good labelled documents
    that pass the fixed rules exceed. Without such labels the fixed rules alone decide. Null and
    wordless texts have zero counts and fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kinds = ", ".join(["doc_id long", *[f"{c} long" for c in COUNTS], *[f"{c} double" for c in RATIOS]])
    measured = documents.select("doc_id", "text").mapInArrow(_measure, kinds).withColumn("base_failed", failed).checkpoint()
    rows = measured.where(~F.col("base_failed")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(*RATIOS).collect()
    if not rows:
        return measured.select("doc_id", *COUNTS, "base_failed", F.lit(0.0).alias("oddity"), F.lit(False).alias("kept"))
    forest = IsolationForest(np.array(rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            oddity = forest.scores(np.stack([batch[c].to_numpy() for c in RATIOS], 1))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ["doc_id", *COUNTS, "base_failed"]), pa.array(oddity)],
                                             ["doc_id", *COUNTS, "base_failed", "oddity"])

    kinds = ", ".join(["doc_id long", *[f"{c} long" for c in COUNTS], "base_failed boolean, oddity double"])
    scored = measured.mapInArrow(score, kinds).checkpoint()
    good = scored.where(~F.col("base_failed")).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    limit = good.agg(F.percentile_approx("oddity", 1 - good_share_lost, 10_000)).first()[0]
    odd = F.col("oddity") > (1.0 if limit is None else limit)
    return scored.withColumn("kept", ~F.col("base_failed") & ~odd)
