"""Quality classification by co-training on two views of a document.

One classifier reads the content: which pairs of bytes its text is made of. The
other reads the page's metadata: source, language, recorded length and layout. Both
start from labelled documents. In every round each labels the unlabelled documents
it is surest about, for the other to learn from. In the end each view is calibrated
on labelled documents kept aside, and the two are combined for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.words import chunks, text_bytes

CONTENT = 1_024
NAMES = 64
# Documents to learn from: at most so many labelled and so many unlabelled ones.
LABELLED, UNLABELLED = 4_000, 4_000
ROUNDS = 5
# Bytes at which a text's shares count half; shorter texts are taken for average ones.
ENOUGH = 200
CLASSES = np.select([np.isin(np.arange(256), list(c)) for c in (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", bytes(range(33, 127)))], range(6), 6)


def content_view(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and how far the text is long enough to judge by them."""
    offsets, data = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pair = (data[:-1].astype(np.int64) * 256 + data[1:]) * 40_503 % 65_521 % CONTENT
    inside = rows[:-1] == rows[1:]
    counts = np.bincount((rows[:-1] * CONTENT + pair)[inside], minlength=len(texts) * CONTENT).reshape(-1, CONTENT)
    total = counts.sum(1, keepdims=True)
    return np.concatenate([np.sqrt(counts / np.maximum(total, 1)), total / (total + ENOUGH)], 1).astype(np.float32)


def metadata_view(texts: pa.Array, named: np.ndarray, n_chars: pa.Array) -> np.ndarray:
    """Source and language (hashed, given in ``named``), recorded length, and shares of kinds of characters.

    The last column says how far the text is long enough to judge by them.
    """
    offsets, data = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kinds = np.bincount(rows * 7 + CLASSES[data], minlength=len(texts) * 7).reshape(-1, 7)
    view = np.zeros((len(texts), NAMES + 10), np.float32)
    for column in named:
        view[np.arange(len(texts)), column] = 0.3
    view[:, NAMES:NAMES + 7] = np.sqrt(kinds / np.maximum(kinds.sum(1, keepdims=True), 1))
    view[:, NAMES + 7] = np.log1p(np.maximum(n_chars.fill_null(0).to_numpy(), 0)) / 10
    view[:, NAMES + 8] = np.log1p(kinds.sum(1) / (1 + kinds[:, 4])) / 10
    view[:, NAMES + 9] = kinds.sum(1) / (kinds.sum(1) + ENOUGH)
    return view


class Logistic:
    """Logistic regression on standardised columns; the last column scales a row's distance from the average."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 1e-3):
        self.mean, self.scale = x[:, :-1].mean(0), x[:, :-1].std(0) + 0.01
        x = np.concatenate([self._standard(x), np.ones((len(x), 1), np.float32)], 1)
        self.weights = speed = np.zeros(x.shape[1])
        for _ in range(steps):
            slope = x.T @ (1 / (1 + np.exp(-(x @ self.weights).clip(-30, 30))) - y) / len(y) + decay * self.weights
            speed = 0.9 * speed - 2.0 * slope
            self.weights = self.weights + speed

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return (x[:, :-1] - self.mean) / self.scale * x[:, -1:] / np.sqrt(len(self.mean))

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self._standard(x) @ self.weights[:-1] + self.weights[-1]


class CoTrained:
    """Two view classifiers and their calibrated combination."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, good_share: float):
        """``labels``: 1 good, 0 bad, -1 unknown. ``good_share``: of all labelled documents, not of these."""
        known = np.flatnonzero(labels >= 0)
        aside = known[::4] if len(set(labels[known[::4]])) == len(set(labels[np.setdiff1d(known, known[::4])])) == 2 else known
        start = labels.copy()
        if aside is not known:
            start[aside] = -1
        free = labels < 0
        own = [start.copy(), start.copy()]
        for turn in range(ROUNDS + 1):
            self.views = [Logistic(x[y >= 0], y[y >= 0]) for x, y in zip(views, own)]
            if turn == ROUNDS:
                break
            for teacher, pupil in ((0, 1), (1, 0)):
                margins = self.views[teacher].margin(views[teacher])
                for label, sure in ((1, margins), (0, -margins)):
                    share = max((start == label).sum() // 10, 1)
                    best = np.flatnonzero(free & (own[pupil] < 0) & (sure > 2))
                    own[pupil][best[np.argsort(-sure[best], kind="stable")[:share]]] = label
        margins = self._margins([x[aside] for x in views])
        self.combined = Logistic(margins, labels[aside])
        self.single = [Logistic(margins[:, [k, 2]], labels[aside]) for k in (0, 1)]
        picked = labels[aside].mean()
        self.shift = np.log(good_share / (1 - good_share)) - np.log(picked / (1 - picked))

    def _margins(self, views: list[np.ndarray]) -> np.ndarray:
        return np.stack([*(v.margin(x) for v, x in zip(self.views, views)), np.ones(len(views[0]))], 1)

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being good by content, by metadata, and by both."""
        both = self._margins(views)
        margins = [self.single[0].margin(both[:, [0, 2]]), self.single[1].margin(both[:, [1, 2]]), self.combined.margin(both)]
        return [1 / (1 + np.exp(-(m + self.shift).clip(-30, 30))) for m in margins]


def _with_metadata(documents: DataFrame, *more: str | Column) -> DataFrame:
    """The columns that the views read; source and language as numbers below ``NAMES``."""
    def name(c: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(NAMES)).alias(c)

    return documents.select("doc_id", "text", name("source"), name("lang"), F.col("n_chars").cast("long").alias("n_chars"), *more)


def _views(part: pa.RecordBatch) -> list[np.ndarray]:
    named = np.stack([part["source"].to_numpy(), part["lang"].to_numpy()])
    return [content_view(part["text"]), metadata_view(part["text"], named, part["n_chars"])]


def train(documents: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Learn from labels (``doc_id``, ``quality`` 1 or 0; null is unknown) and unlabelled documents.

    Both are picked by a hash of the id up to their bounds. None unless there are both labels.
    """
    def some(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)

    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    free = documents.select("doc_id").join(known, "doc_id", "left_anti").withColumn("label", F.lit(-1))
    picked = some(known.where("label = 1"), LABELLED // 2).unionAll(some(known.where("label = 0"), LABELLED // 2)).unionAll(some(free, UNLABELLED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = [pa.array([v.tobytes() for v in view]) for view in _views(part)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], *rows], ["doc_id", "label", "content", "metadata"])

    rows = (_with_metadata(documents.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(picked), "doc_id"), "label")
            .mapInArrow(run, "doc_id long, label int, content binary, metadata binary").toArrow().sort_by("doc_id"))
    label = rows["label"].to_numpy()
    if not {0, 1} <= set(label.tolist()):
        return None
    good, bad = known.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    return CoTrained([np.frombuffer(b"".join(rows[c].to_pylist()), np.float32).reshape(len(label), -1) for c in ("content", "metadata")],
                     label, good / (good + bad))


def classify(documents: DataFrame, model: CoTrained | None, reject_below: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``kept``.

    Takes ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``; any of them may be null. Scores are
    probabilities of being good; documents are dropped below ``reject_below``, so that short
    and unusual ones stay unless they are clearly bad. Without a model all scores are 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                scores = shared.value.scores(_views(part)) if shared.value else [np.ones(part.num_rows)] * 3
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, scores)], ["doc_id", "content_score", "metadata_score", "score"])

    scored = _with_metadata(documents).mapInArrow(run, "doc_id long, content_score double, metadata_score double, score double")
    return scored.withColumn("kept", F.col("score") >= reject_below)


def good_documents(documents: DataFrame, model: CoTrained | None, reject_below: float = 0.3) -> DataFrame:
    """The documents that ``classify`` keeps, with their own columns.

    Each row is judged by itself where it is read, so null and repeated ids make no difference.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("others")
    rows = _with_metadata(documents, others).drop("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                if shared.value:
                    part = part.filter(pa.array(shared.value.scores(_views(part))[-1] >= reject_below))
                yield part.select(["text", "others"])

    kept = rows.mapInArrow(run, rows.select("text", "others").schema)
    return kept.select(*["text" if c == "text" else F.col("others").getField(c).alias(c) for c in documents.columns])
