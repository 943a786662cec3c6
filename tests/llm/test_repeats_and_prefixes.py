"""Repeated strings, fill-in-the-middle texts and the prefix trie against plain versions, on small invented rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbonlake.llm import fill_in_middle, prefix_trie, repeated_text
from carbonlake.llm.queries import prefix_trie_report


def with_more(rows):
    """Rows with columns named like those that the operators work with."""
    return rows.withColumns({c: F.lit("x") for c in ("document", "start", "output", "gram", "kept")})


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def plain_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = [m.span() for m in re.finditer("x+", "".join("x" if g else "." for g in gone))]
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("length, gram, block", [(20, None, 1 << 21), (33, 3, 50), (20, 20, 64)])
def test_repeated_strings_are_removed_like_by_a_full_search(spark, monkeypatch, length, gram, block):
    monkeypatch.setattr(repeated_text, "BLOCK", block)
    rng = random.Random(3)
    passages = ["".join(rng.choices("abé ", k=60)) for _ in range(6)]
    texts = []
    for _ in range(90):
        cuts = [sorted(rng.choices(range(60), k=2)) for _ in range(rng.randrange(6))]
        texts.append("".join(rng.choice(passages)[a:b] + rng.choice(["", "x", "yz"]) for a, b in cuts))
    texts += ["a" * 100, "ab" * 50, None, "", texts[5], texts[5]]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    documents = with_more(spark.createDataFrame(rows, "doc_id long, text string")).repartition(5)
    got = repeated_text.without_repeats(documents, length, gram).collect()
    want = [(i, *found) for (i, _), found in zip(rows, plain_repeats([t for _, t in rows], length))]
    assert in_order((r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got) == in_order(want)


def test_a_string_in_every_document_spreads_over_tasks_and_is_still_found(spark):
    common = "".join(random.Random(1).choices("abcdefgh", k=50))
    texts = [hashlib.md5(str(i).encode()).hexdigest() + common for i in range(3000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.n_removed for r in repeated_text.without_repeats(documents, 45).collect()}
    assert found == {i: removed for i, (_, removed, *_) in enumerate(plain_repeats(texts, 45))}
    assert min(found.values()) >= 50
    assert repeated_text.without_repeats(documents.limit(0), 45).count() == 0


def test_rank_index_is_exact():
    rng = np.random.default_rng(2)
    for steps in ([0], rng.integers(0, 90, 5000), np.repeat([0, 5000, 1], 300), rng.integers(0, 2, 700) * 10**6):
        offsets = np.cumsum(steps)
        index = fill_in_middle.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert index.residual.dtype == np.int8
    assert len(fill_in_middle.RankIndex(np.arange(0, 10**6, 7)).first) == 1


def test_fill_in_middle_cuts_whole_lines_and_can_be_undone(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["ab", "é€𝄞", "\n", "<", "P>", " "]) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "\n", "one", "a\n\n", "has <M> inside\nit", "x\n" * 500]
    rows = [(i if i % 11 else None, t) for i, t in enumerate(texts)]
    documents = with_more(spark.createDataFrame(rows, "doc_id long, text string"))
    made = fill_in_middle.fill_in_middle(documents).withColumn("restored", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    want = []
    for doc_id, text in rows:
        text = text or ""
        lines = re.findall("[^\n]*\n|[^\n]+", text)
        digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode())
        draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        if not text or re.search("<[PSM]>", text):
            want.append((doc_id, len(lines), "plain", None, None, text, text))
        elif draws[3] % 100 < 50:
            want.append((doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            want.append((doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    assert in_order(made) == in_order(want)
    assert {r.form for r in made} == {"plain", "spm", "psm"}
    assert {r.form for r in fill_in_middle.fill_in_middle(documents, percent=0).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


@pytest.mark.parametrize("counters", [1 << 25, 1])
def test_prefix_trie_equals_a_plain_one(spark, monkeypatch, counters):
    monkeypatch.setattr(prefix_trie, "COUNTERS_PER_PREFIX", min(counters, 8))
    # Made-up chats over few different turns, so that many share their start; one chat occurs very often.
    rng = random.Random(6)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(6))] for i in range(0, 900, 3)}
    chats |= {i: [("user", "hi"), ("bot", "hello")] for i in range(1000, 4000)}
    members = defaultdict(list)
    for i, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, of in sorted(members.items(), key=lambda n: -len(n[0])):
        leaves[node] += not children[node]
        saved[node] += (len(of) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    want = [(min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children[node], leaves[node], saved[node],
             sha256(",".join(str(i) for i in of if len(chats[i]) == len(node)).encode())) for node, of in members.items()]
    table = spark.createDataFrame([*chats.items(), (None, [("user", "hi")])], "conv_id long, turns array<struct<role: string, text: string>>")
    assert in_order(prefix_trie_report(with_more(table)).collect()) == in_order(want)
    assert prefix_trie_report(table.limit(0)).count() == 0
