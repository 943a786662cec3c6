"""Fill-in-the-middle training texts: a span of lines moves to the end of its document.

Cuts fall on line ends. A batch's line ends are looked up through a learned index: segments of a straight line predict the
offset of each line end from its rank to within a fixed error, and a stored residual makes every prediction exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.words import chunks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes that a predicted offset may be away from the real one.
INDEX_ERROR = 127


class RankIndex:
    """Offsets by rank, for ``offsets`` that never fall: straight segments and one byte of residual per offset."""

    def __init__(self, offsets: np.ndarray, error: int = INDEX_ERROR):
        first, base, slope = [], [], []
        rank, reach = 0, 64
        while rank < len(offsets):
            rise = offsets[rank + 1:rank + reach] - offsets[rank]
            steps = np.arange(1, len(rise) + 1)
            # Slopes that keep all offsets up to each rank within the error.
            low = np.maximum.accumulate((rise - error + 0.5) / steps)
            high = np.minimum.accumulate((rise + error - 0.5) / steps)
            fits = int(np.argmax(low > high)) if (low > high).any() else len(rise)
            if fits == len(rise) and rank + reach < len(offsets):
                reach *= 2
                continue
            first.append(rank)
            base.append(offsets[rank])
            slope.append((low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0)
            rank += fits + 1
            reach = max(64, 2 * fits)
        self.first, self.base, self.slope = np.array(first, np.int64), np.array(base, np.int64), np.array(slope)
        self.residual = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int8 if error < 128 else np.int64)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.residual[ranks]


def _line_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines begin and end, text after text, and the rank of each text's first bound; text i has first[i + 1] - first[i] - 1 lines."""
    ends = np.flatnonzero(data == 10) + 1
    text = np.searchsorted(offsets, ends - 1, side="right") - 1
    breaks = np.bincount(text, minlength=len(offsets) - 1)
    filled = np.diff(offsets) > 0
    open_end = filled.copy()
    open_end[filled] = data[offsets[1:][filled] - 1] != 10
    first = np.concatenate([[0], np.cumsum(breaks + open_end + 1)])
    bounds = np.repeat(offsets[1:], np.diff(first))
    bounds[first[:-1]] = offsets[:-1]
    bounds[np.arange(len(ends)) + first[text] + 1 - (np.cumsum(breaks) - breaks)[text]] = ends
    return bounds, first


def _draws(seed: int, doc_ids: pa.Array) -> np.ndarray:
    """Four unsigned 32-bit numbers for each document, from its id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids.to_pylist())
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange ``percent`` of the documents into prefix, suffix and middle, cut at two line ends.

    Takes ``doc_id`` and ``text``; other columns are ignored. The cuts, the choice of documents and the order of the parts
    depend only on ``seed`` and ``doc_id`` (null counts as empty text), so a rerun gives the same texts. Returns one row per
    input row: ``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, which is for each form

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of those rearranged,
    * ``plain``: the text as it is, with null lengths. Empty and null texts and those that hold a marker stay plain.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            for part in chunks(batch):
                offsets, data = text_bytes(part["text"])
                bounds, first = _line_bounds(offsets, data)
                index, lines = RankIndex(bounds), np.diff(first) - 1
                draws = _draws(seed, part["doc_id"])
                ranks = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1) + first[:-1, None]
                cuts = index[ranks]
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                lengths = np.diff(chars[np.column_stack([offsets[:-1], cuts])], axis=1)
                raw, forms, outputs = data.tobytes(), [], []
                for begin, end, (a, b), (chosen, order) in zip(offsets[:-1], offsets[1:], cuts, draws[:, 2:] % 100):
                    text = raw[begin:end]
                    if not text or chosen >= percent or any(m in text for m in markers):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    p, s = markers[0] + raw[begin:a], markers[1] + raw[b:end]
                    forms.append("spm" if order < suffix_first_percent else "psm")
                    outputs.append((s + p if order < suffix_first_percent else p + s) + markers[2] + raw[a:b])
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(lines), pa.array(forms), *(pa.array(n, mask=plain) for n in lengths.T),
                     pa.array(outputs, pa.string())],
                    ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    texts = documents.select("doc_id", "text")
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {doc_id}, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The document that an output was made from."""
    before_middle, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))

    def after(marker: str, other: str) -> Column:
        return F.split_part(F.split_part(before_middle, F.lit(marker), F.lit(2)), F.lit(other), F.lit(1))

    return F.when(form == "plain", output).otherwise(F.concat(after(PREFIX, SUFFIX), middle, after(SUFFIX, PREFIX)))
