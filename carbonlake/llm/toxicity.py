"""Toxicity from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all terms of the
examples: words and word beginnings. Each term's weight also grows with how far it goes
with the label, so that ordinary words do not drown a few telling ones. The examples are
kept in an inverted index, cut into blocks that know the largest weight of each frequent
term in them. What texts share in rarer terms is added up first; frequent terms are only
compared in blocks that can still hold a nearer example than those found, so the result
equals a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.words import Words, chunks

# Labelled examples of each kind and neighbours.
EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 256
# Terms in most examples, compared as dense vectors, and texts compared at once.
FREQUENT = 512
GROUP = 128
BEGINNINGS = (6,)
# Part of a term's weight that does not depend on the label.
BASE_WEIGHT = 0.001
# Cosines are rounded to this, so that equal ones stay equal in whatever order they are added up.
UNIT = np.float32(2.0 ** -21)
# Weight of the overall share of toxic examples beside the neighbours' votes.
PRIOR = 0.5


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the number of the text each is in.

    Punctuation at the end of a word is cut off.
    """
    words = Words(texts)
    end = words.end.copy()
    for _ in range(3):
        last = words.data[end - 1]
        end -= (end - words.start > 1) & (last < 127) & ~((last > 96) & (last < 123)) & ~((last > 47) & (last < 58))
    found, where = [words.hash_spans(words.start, end)], [words.text_of]
    for size in BEGINNINGS:
        long = end - words.start > size
        start = words.start[long]
        found.append(words.hash_spans(start, start + size) ^ np.uint64(size))
        where.append(words.text_of[long])
    return np.concatenate(found), np.concatenate(where)


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of the chunk each term is."""
    for batch in batches:
        for part in chunks(batch):
            found, where = terms(part["text"])
            toxic = part["toxic"].to_numpy()
            pairs = np.unique(np.stack([found, where.astype(np.uint64)], 1), axis=0) if len(found) else np.zeros((0, 2), np.uint64)
            term, at = np.unique(pairs[:, 0], return_inverse=True)
            bad = np.bincount(at, toxic[pairs[:, 1].astype(np.int64)], len(term)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(np.bincount(at, minlength=len(term))), pa.array(bad)],
                                             ["term", "n", "bad"])


class Examples:
    """An inverted index of labelled examples over terms with their weights."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray):
        order = np.argsort(vocabulary)
        self.vocabulary, self.weights = vocabulary[order], weights[order]
        self.prior = self.none = 0.0

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and weight of every non-zero entry; each text's vector has length one."""
        found, where = terms(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, found), len(self.vocabulary) - 1)
        hit = self.vocabulary[at] == found
        cells, n = np.unique(where[hit] * len(self.vocabulary) + at[hit], return_counts=True)
        text, term = np.divmod(cells, len(self.vocabulary))
        weight = (1 + np.log(n)) * self.weights[term]
        return text, term, weight / np.sqrt(np.bincount(text, weight ** 2, len(texts)))[text]

    def add(self, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> Examples:
        """Index the examples: label, terms and weights."""
        labels = np.array([r[0] for r in rows])
        self.prior = float(labels.mean()) if len(rows) else 0.0
        empty = np.array([len(r[1]) == 0 for r in rows], bool)
        # What a text without any term is taken for.
        self.none = float((labels[empty].sum() + self.prior) / (empty.sum() + 1)) if len(rows) else 0.0
        rows = sorted((r for r in rows if len(r[1])), key=lambda r: r[1][np.argmax(r[2])])  # like examples share blocks
        self.labels = np.array([r[0] for r in rows], float)
        self.blocks = -(-len(rows) // BLOCK)
        example = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[1]) for r in rows])
        term = np.concatenate([np.zeros(0, np.int32), *(np.asarray(r[1], np.int32) for r in rows)])
        weight = np.concatenate([np.zeros(0, np.float32), *(r[2] for r in rows)], dtype=np.float32)
        n = np.bincount(term, minlength=len(self.vocabulary))
        frequent = np.argsort(-n, kind="stable")[:FREQUENT]
        self.column = np.full(len(n), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        dense = self.column[term] >= 0
        self.often = example[dense], self.column[term[dense]], weight[dense]
        self.bounds = np.searchsorted(self.often[0], np.arange(self.blocks + 1) * BLOCK)
        self.highest = np.zeros((len(frequent), self.blocks), np.float32)
        np.maximum.at(self.highest, (self.often[1], self.often[0] // BLOCK), self.often[2])
        example, term, weight = example[~dense], term[~dense], weight[~dense]
        order = np.argsort(term, kind="stable")
        self.entries = np.empty(len(order), np.int64)  # example and weight side by side, read in one go
        self.entries.view(np.int32)[::2], self.entries.view(np.float32)[1::2] = example[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(n) + 1)).astype(np.int32)
        return self

    def _rare(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What a text shares with each example in the terms that are not frequent."""
        first, last = self.first[term], self.first[term + 1]
        found = np.concatenate([np.zeros(0, np.int64), *(self.entries[a:b] for a, b in zip(first.tolist(), last.tolist()))])
        shared = found.view(np.float32)[1::2] * np.repeat(weight.astype(np.float32), last - first)
        return np.bincount(found.view(np.int32)[::2], shared, self.blocks * BLOCK)

    def search(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``n`` texts the ``NEIGHBOURS`` examples with the highest cosine, and the cosines; zero means none."""
        often = self.column[term] >= 0
        query = np.zeros((n, len(self.highest)), np.float32)
        query[text[often], self.column[term[often]]] = weight[often]
        text, term, weight = text[~often], term[~often], weight[~often]
        cuts = np.searchsorted(text, np.arange(n + 1))
        shared = np.empty((n, self.blocks, BLOCK), np.float32)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            shared[i] = self._rare(term[a:b], weight[a:b]).reshape(self.blocks, BLOCK)
        part = shared.max(2)
        bound = (part + query @ self.highest) * np.float32(1.0001) + UNIT
        # So many blocks hold an example at least this near.
        least = -np.partition(-part, NEIGHBOURS - 1, 1)[:, NEIGHBOURS - 1] if self.blocks >= NEIGHBOURS else np.zeros(n, np.float32)
        least -= 2 * UNIT
        for block in range(self.blocks):
            rows = np.flatnonzero(bound[:, block] >= least)
            if len(rows):
                own = slice(self.bounds[block], self.bounds[block + 1])
                examples = np.zeros((len(self.highest), BLOCK), np.float32)
                examples[self.often[1][own], self.often[0][own] - block * BLOCK] = self.often[2][own]
                shared[rows, block] += query[rows] @ examples
        best, similarity = np.zeros((n, NEIGHBOURS), np.int64), np.zeros((n, NEIGHBOURS), np.float32)
        for i, score in enumerate(shared.reshape(n, -1)):
            last = np.partition(score, -NEIGHBOURS)[-NEIGHBOURS]
            near = np.flatnonzero(score >= max(last - UNIT, UNIT))
            rounded = np.round(score[near] / UNIT) * UNIT
            top = np.argsort(-rounded, kind="stable")[:NEIGHBOURS]
            best[i, :len(top)], similarity[i, :len(top)] = near[top], rounded[top]
        return best, similarity

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``NEIGHBOURS`` examples with the highest cosine over zero, and their cosines."""
        best, similarity = self.search(np.zeros(len(term), np.int64), term, weight, 1)
        return best[similarity > 0], similarity[similarity > 0]

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Share of toxic votes, each weighted by its closeness, and the number of neighbours that voted."""
        text, term, weight = self.vectors(texts)
        score, votes = np.full(len(texts), self.none), np.zeros(len(texts), np.int64)
        known, text = np.unique(text, return_inverse=True)
        for start in range(0, len(known), GROUP):
            group = known[start:start + GROUP]
            own = slice(*np.searchsorted(text, (start, start + GROUP)))
            best, similarity = self.search(text[own] - start, term[own], weight[own], len(group))
            closeness = similarity ** 2
            score[group] = ((closeness * self.labels[best]).sum(1) + PRIOR * self.prior) / (closeness.sum(1) + PRIOR)
            votes[group] = (similarity > 0).sum(1)
        return score, votes


def learn_examples(documents: DataFrame, labels: DataFrame) -> Examples | None:
    """Weigh all terms and index examples from ``labels`` (``doc_id``, ``toxic``) and their documents.

    Takes up to ``EXAMPLES`` labelled documents of each kind, picked by a hash of their id;
    null labels are skipped. Returns None unless there are examples of both kinds.
    """
    picked = None
    for kind in (0, 1):
        some = (labels.where(F.col("toxic") == kind).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
        picked = some if picked is None else picked.unionAll(some)
    examples = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").checkpoint()
    total, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad == 0 or bad == total:
        return None
    found = (examples.mapInArrow(_distinct_terms, "term long, n long, bad long").groupBy("term")
             .agg(F.sum("n").cast("int").alias("n"), F.sum("bad").cast("int").alias("bad")).toArrow())
    if not found.num_rows:
        return None
    n, toxic = found["n"].to_numpy().astype(float), found["bad"].to_numpy()
    # Correlation between having the term and being toxic.
    going_together = np.abs(toxic * total - n * bad) / np.sqrt((n + 0.5) * (total - n + 0.5) * bad * (total - bad))
    index = Examples(found["term"].to_numpy().view(np.uint64), np.log(1 + total / n) * (going_together + BASE_WEIGHT))
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                text, term, weight = shared.value.vectors(part["text"])
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.ListArray.from_arrays(ends, term.astype(np.int32)),
                                                  pa.ListArray.from_arrays(ends, weight.astype(np.float32))], ["toxic", "terms", "weights"])

    rows = examples.mapInArrow(run, "toxic int, terms array<int>, weights array<float>").toArrow()
    return index.add([(label, terms.values.to_numpy(), weights.values.to_numpy()) for batch in rows.to_batches()
                      for label, terms, weights in zip(batch["toxic"].to_pylist(), batch["terms"], batch["weights"])])


def score_toxicity(documents: DataFrame, examples: Examples | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``votes`` (neighbours found) of every document's whole text.

    A null or empty text, like any text without a term of the examples, gets the
    share of toxic examples among labelled texts of that kind. Without examples every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                n = part.num_rows
                score, votes = shared.value.scores(part["text"]) if shared.value else (np.zeros(n), np.zeros(n, np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array(votes)], ["doc_id", "score", "votes"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, votes long")
