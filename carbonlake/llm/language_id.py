"""Language identification by prediction by partial matching.

For every language, a tree of contexts of up to three bytes counts which byte
followed. A byte's code length under a language comes from the longest context
that the language has seen: the byte's own share if it followed there before,
else the cost of an escape plus the code length in the next shorter context, and
in the end eight bits. A text gets the language that codes it in the fewest bits.
The counts stay fixed while scoring, so the code length of each byte in each
context is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.words import LOWER, chunks, text_bytes

ORDER = 3
# Contexts kept, by how often they occur; together with the 256 bytes this bounds the model.
CONTEXTS = 50_000
LANGUAGES = 64
START = 10  # texts are read as if three line breaks stood before them


def _histories(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text offsets, and each byte with the three before it as one number, the latest in the low bits."""
    offsets, data = text_bytes(texts)
    data = LOWER[data].astype(np.uint32)
    sizes = np.diff(offsets)
    grams = data.copy()
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), START, np.uint32)
        earlier[back:] = data[:-back]
        for k in range(back):
            earlier[offsets[:-1][sizes > k] + k] = START
        grams |= earlier << np.uint32(8 * back)
    return offsets, grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each byte in its full context, by language, added up over the task."""
    seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush(lang: str) -> pa.RecordBatch:
        grams, counts = _add_up(seen.pop(lang))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                                          ["lang", "gram", "n"])

    for batch in batches:
        for part in chunks(batch):
            for lang in pc.unique(part["lang"]).to_pylist():
                _, grams = _histories(part["text"].filter(pc.equal(part["lang"], lang)))
                seen.setdefault(lang, []).append(np.unique(grams, return_counts=True))
                if len(seen[lang]) >= 32:
                    seen[lang] = [_add_up(seen[lang])]
                    if len(seen[lang][0][0]) > 1_000_000:
                        yield flush(lang)
    for lang in list(seen):
        yield flush(lang)


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


class LanguageModel:
    """Code lengths in bits of every byte after every kept context, by language."""

    def __init__(self, languages: list[str], rows: list[tuple[int, int, int, int, int]]):
        """``rows``: language number, length of the context, context, byte and count."""
        self.languages = languages
        lang, length, context, byte, n = np.array(rows, np.int64).reshape(-1, 5).T
        codes = np.unique(byte)
        self.code = np.zeros(256, np.int32)  # 0 stands for all bytes that were never seen
        self.code[codes] = np.arange(1, len(codes) + 1)
        self.width = len(codes) + 1
        # Contexts of each length in order; the empty one is number 0. A context that was not kept falls back to a shorter one.
        names = [np.unique(context[length == k]) for k in range(ORDER + 1)]
        first = np.cumsum([0, *map(len, names)])
        self.names, self.first = names, first
        state = np.concatenate([first[k] + np.searchsorted(names[k], context[length == k]) for k in range(ORDER + 1)])
        order = np.argsort(length, kind="stable")
        lang, byte, n = lang[order], byte[order], n[order]
        bits = np.zeros((len(languages), first[-1], self.width), np.float32)
        shorter = np.zeros(first[-1], np.int64)
        for k in range(1, ORDER + 1):
            shorter[first[k]:first[k + 1]] = self._state(names[k] & ((1 << 8 * (k - 1)) - 1), k - 1)
        for number in range(len(languages)):
            own = lang == number
            total = np.bincount(state[own], n[own], first[-1])
            kinds = np.bincount(state[own], minlength=first[-1])
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0)
            for k in range(ORDER + 1):
                here = slice(first[k], first[k + 1])
                bits[number, here] = escape[here, None] + (bits[number, shorter[here]] if k else 8.0)
                mine = own & (state >= first[k]) & (state < first[k + 1])
                at = state[mine]
                bits[number, at, self.code[byte[mine]]] = np.log2((total + kinds)[at] / n[mine])
        self.bits = bits.astype(np.float16).reshape(len(languages), -1)
        self.tables = None

    def _state(self, context: np.ndarray, length: int) -> np.ndarray:
        """The number of each context, or of its longest kept ending."""
        if length == 0:
            return np.zeros(len(context), np.int64)
        at = np.searchsorted(self.names[length], context)
        kept = at < len(self.names[length])
        kept[kept] = self.names[length][at[kept]] == context[kept]
        found = self.first[length] + at
        if not kept.all():
            found[~kept] = self._state(context[~kept] & ((1 << 8 * (length - 1)) - 1), length - 1)
        return found

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text under each language."""
        offsets, grams = _histories(texts)
        contexts, where = self._contexts(grams >> np.uint32(8))
        at = contexts[where] * self.width + self.code[grams & np.uint32(255)]
        total = np.zeros((len(self.languages), len(grams) + 1))
        for row, bits in zip(total, self.bits):
            np.cumsum(bits[at], dtype=np.float64, out=row[1:])
        return np.diff(total[:, offsets], axis=1)

    def _contexts(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State numbers, and for each given three-byte context where its state number stands."""
        if self.tables is None:  # one dense table over the seen bytes, built by each worker
            seen = np.flatnonzero(self.code)
            values = np.concatenate([[0], seen])
            self.tables = self._state((values[:, None, None] << 16 | values[None, :, None] << 8 | values[None, None, :]).ravel(), ORDER)
        code, w = self.code, self.width
        return self.tables, (code[context >> np.uint32(16)] * w + code[context >> np.uint32(8) & np.uint32(255)]) * w + code[context & np.uint32(255)]


def train(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of all given rows; rows with a null in either are skipped.

    Up to ``LANGUAGES`` languages, the most frequent ones, are learned. Returns None without any rows.
    """
    grams = (labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
             .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    found = grams.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()
    languages = sorted(r.lang for r in found)
    if not languages:
        return None
    lengths = F.explode(F.array(*map(F.lit, range(ORDER + 1)))).alias("length")
    # The byte is in the low eight bits of a gram, its context above; a shorter context keeps the lower bits.
    counts = (grams.where(F.col("lang").isin(languages)).select("lang", lengths, "gram", "n")
              .select("lang", "length", F.shiftright("gram", 8).bitwiseAND(F.expr("shiftleft(1L, 8 * length) - 1")).alias("context"),
                      F.col("gram").bitwiseAND(F.lit(255)).alias("byte"), "n")
              .groupBy("lang", "length", "context", "byte").agg(F.sum("n").alias("n")).checkpoint())
    kept = (counts.groupBy("length", "context").agg(F.sum("n").alias("total"))
            .orderBy(F.desc("total"), "length", "context").limit(CONTEXTS).select("length", "context"))
    rows = counts.join(F.broadcast(kept), ["length", "context"]).select("lang", "length", "context", "byte", "n").toArrow()
    numbers = {lang: i for i, lang in enumerate(languages)}
    lang = [numbers[x] for x in rows["lang"].to_pylist()]
    return LanguageModel(languages, list(zip(lang, *(rows[c].to_pylist() for c in ("length", "context", "byte", "n")))))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text.

    The score is the share of the chosen language when every language is weighed by
    the probability it gives the text's average word-length stretch of five bytes. A
    null text and one without a letter is ``und`` with score 0, as is every text if
    there is no model.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in chunks(batch):
                texts = part["text"]
                known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(texts), "und", object), np.zeros(len(texts))
                if model and known.any():
                    bits = model.code_lengths(texts)
                    sizes = np.maximum(np.diff(text_bytes(texts)[0]), 1)
                    odds = np.exp2(-5 * (bits - bits.min(0)) / sizes)
                    best = np.where(known, np.array(model.languages, object)[bits.argmin(0)], best)
                    score = np.where(known, 1 / odds.sum(0), 0.0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(best, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
