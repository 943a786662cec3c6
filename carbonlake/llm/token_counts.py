"""Count the tokens of texts under a byte-level byte-pair encoding.

A text is cut into pieces by the tokenizer's pattern. Within a piece, the adjacent
pair of symbols with the lowest merge rank is merged again and again; a heap holds
the pairs and a linked list the symbols, so a piece of n bytes takes O(n log n)
steps however long it is. A merge leaves one symbol fewer, so the count is the
bytes of the piece minus the merges, and token ids are never looked up.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from carbonlake.llm.words import text_bytes

# The published split pattern of byte-level tokenizers.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces whose counts a worker remembers before it starts afresh.
REMEMBERED = 400_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PieceCounts(dict):
    """Tokens by piece, worked out on first use."""

    def __init__(self, tokenizer: str):
        rules = json.loads(tokenizer)
        kind = rules["pre_tokenizer"]
        if rules["model"]["type"] != "BPE" or rules["normalizer"] or kind["type"] != "ByteLevel" or kind["add_prefix_space"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space can be counted")
        merges = rules["model"]["merges"]
        self.ranks = {tuple(m.split(" ")) if isinstance(m, str) else tuple(m): rank for rank, m in enumerate(merges)}
        self.letters = _byte_letters()
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        symbols = [self.letters[b] for b in piece.encode()]
        count = self[piece] = len(symbols) - self._merges(symbols)
        return count

    def _merges(self, symbols: list[str | None]) -> int:
        ranks, last = self.ranks, len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j == last or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has been merged meanwhile
            merges += 1
            symbols[i], symbols[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[new], h, new))
        return merges

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string counts as that one token."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def _piece_counts(tokenizer: str) -> PieceCounts:
    """The worker's counts, kept from task to task."""
    return PieceCounts(tokenizer)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole text.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read once by the
    driver and sent to the workers. Null and empty texts have 0 bytes and tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(tokenizer.value)
        for batch in batches:
            sizes = np.diff(text_bytes(batch["text"])[0])
            tokens = [counts.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
