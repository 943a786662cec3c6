"""Near-duplicate documents by chosen-path set similarity join.

Every document becomes the set of its word shingles and a fixed row of minwise values of that set. Several independent
trees branch the documents: a node picks a minwise position (sometimes two) and sends each document to the child named by
its value there, so similar documents keep meeting while others part. Nodes that are still large are branched further.

Within a node all members are compared, by compact sketches that rule out pairs well below the threshold, and links are
confirmed on the full shingle sets. In the first turns every member is paired with the nearest ones of other groups only,
which joins most of a family of copies with few pairs. In the last one the sets themselves meet in the nodes that still
hold several groups, and only links leave the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.components import connected_components
from carbonlake.llm.words import Words, chunks, constants, mix
from carbonlake.plans.workspace import shared_dir, written_once

# Minwise functions: each gives four bits of the sketch, and the first BRANCHING choose branches.
FUNCTIONS = 256
BRANCHING = 64
# Levels of all trees, and levels added at a time to nodes that are still large, at most so often.
LEVELS = 3
DEEPENINGS = 5
# Members compared with each other in one task.
NODE_SIZE = 4_096
# Nearest members of other groups that each member is paired with, turn by turn, before whole nodes are compared.
TURNS = (1, 4)
# Pairs measured at once.
PAIRS = 1 << 17


def _branched(values: np.ndarray, owners: np.ndarray, nodes: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that documents reach some levels further down; ``values`` has a row of minwise values per document.

    A quarter of nodes have two children for a document. These 1.25 on average, the inverse of the similarity threshold of
    0.8, keep a pair at the threshold meeting in one child per level.
    """
    turn = constants(5, 13)

    def child(position: np.ndarray, of: np.ndarray) -> np.ndarray:
        return mix(nodes[of] * turn[0] + values[owners[of], position[of]] * turn[1] + position[of].astype(np.uint64))

    for _ in range(levels):
        first = mix(nodes * turn[2]) % np.uint64(BRANCHING)
        second = (first + np.uint64(1) + mix(nodes * turn[3]) % np.uint64(BRANCHING - 1)) % np.uint64(BRANCHING)
        every, two = np.arange(len(nodes)), np.flatnonzero(mix(nodes * turn[4]) & np.uint64(3) == 0)
        nodes = np.concatenate([child(first.astype(np.int64), every), child(second.astype(np.int64), two)])
        owners = np.concatenate([owners, owners[two]])
    return owners, nodes


def _sketches(shingle_size: int, trees: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, roots = constants(FUNCTIONS, 11), constants(trees, 12)
        for batch in batches:
            for part in chunks(batch):
                shingles, first = Words(part["text"]).shingles(shingle_size)
                has = np.flatnonzero(np.diff(first) > 0)
                n = np.zeros(len(part), np.int64)
                keys = np.zeros((2, len(part)), np.uint64)
                for i in has:
                    members = np.unique(shingles[first[i]:first[i + 1]])
                    n[i] = len(members)
                    keys[:, i] = members.sum(), mix(members).sum()
                minwise = np.zeros((len(part), FUNCTIONS), np.uint64)
                if len(has):
                    for k, factor in enumerate(factors):
                        minwise[has, k] = np.minimum.reduceat(shingles * factor, first[:-1][has])
                minwise = mix(minwise)
                nibbles = (minwise & np.uint64(15)).astype(np.uint8)
                sketch = nibbles[:, ::2] << 4 | nibbles[:, 1::2]
                values = minwise[:, :BRANCHING] >> np.uint64(32)
                owners, nodes = _branched(values, np.repeat(has, trees), np.tile(roots, len(has)), LEVELS)
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), *map(pa.array, keys.view(np.int64)), _binary(sketch), _binary(values.astype(np.uint32)),
                     pa.ListArray.from_arrays(ends, nodes[order].view(np.int64))],
                    ["doc_id", "n_shingles", "k0", "k1", "sketch", "values", "nodes"])

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of an array as bytes."""
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(0, (len(rows) + 1) * width, width, dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _rows(column: pa.Array, dtype: type) -> np.ndarray:
    """The opposite of :func:`_binary`."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype).reshape(len(column), -1)


def _deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _rows(batch["values"], np.uint32).astype(np.uint64)
        owners, nodes = _branched(values, np.arange(len(batch)), batch["node"].to_numpy().view(np.uint64), LEVELS)
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owners)), pa.array(nodes.view(np.int64))], ["id", "node"])


def _members(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Every document in every final node of two or more: ``id`` and ``node``; and the nodes that are still too large.

    Documents that have not parted after many levels are nearly all alike. Such a node is dealt to parts, differently in
    every tree, and each part gets the node's first document too. Once most of them are joined, :func:`_across` brings
    the others together with the whole node.
    """
    rows, found = sets.select("id", F.explode("nodes").alias("node")), None
    for turn in range(DEEPENINGS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
        rows = written_once(rows.join(sizes, "node"))
        done = rows.where(F.col("size") <= NODE_SIZE).select("id", "node")
        found = done if found is None else found.unionAll(done)
        rows = rows.where(F.col("size") > NODE_SIZE)
        if rows.isEmpty():
            return found, None
        if turn < DEEPENINGS:
            rows = rows.select("id", "node").join(sets.select("id", "values"), "id").mapInArrow(_deeper, "id long, node long")
    parts = F.ceil(F.col("size") / (NODE_SIZE // 2))
    dealt = rows.select("id", F.xxhash64("node", F.pmod(F.xxhash64("id", "node"), parts)).alias("node"))
    firsts = rows.where("id = first").select("id", "node", F.explode(F.sequence(F.lit(0), parts - 1)).cast("long").alias("part")).select(
        "id", F.xxhash64("node", "part").alias("node"))
    return found.unionAll(dealt.unionAll(firsts).distinct()), rows.select("id", "node")


def _across(large: DataFrame, links: DataFrame) -> DataFrame:
    """Members of too large nodes, dealt so that any two of different groups meet: ``id`` and ``node``.

    Of two such members at least one is outside the node's largest group. Those outside are cut into blocks, all members
    into parts, and every block meets every part.
    """
    grouped = written_once(large.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id")))
    groups = grouped.groupBy("node", "component").agg(F.count("*").alias("size"))
    half = NODE_SIZE // 2
    nodes = groups.groupBy("node").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.ceil(F.sum("size") / half).alias("parts"),
        F.ceil((F.sum("size") - F.max("size")) / half).alias("blocks")).where("blocks > 0")
    rows = grouped.join(nodes, "node").withColumn("part", F.pmod(F.xxhash64("id", "node"), "parts"))
    everyone = rows.select("id", "node", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    outside = rows.where("component != largest").withColumn("block", F.pmod(F.xxhash64("node", "id"), "blocks")).select(
        "id", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "block")
    return everyone.unionAll(outside).select("id", F.xxhash64("node", "part", "block").alias("node")).distinct()


def _near(percent: int, nearest: int | None):
    """For each member, the ``nearest`` ones of its node but of other groups whose sketches allow the threshold.

    Without ``nearest``, the members that have any: columns ``node`` and ``id`` instead of ``a`` and ``b``. Of the values in a
    sketch, those of a pair at the threshold differ in 15/16 * (1 - similarity) on average; four standard deviations more
    are let through.
    """
    apart = 15 / 16 * (1 - percent / 100)
    limit = FUNCTIONS * apart + 4 * (FUNCTIONS * apart * (1 - apart)) ** 0.5

    def closest(pairs: list[np.ndarray]) -> list[np.ndarray]:
        """Rows of member, other and distance without those beyond each member's nearest."""
        rows = np.concatenate(pairs, axis=1)
        rows = rows[:, np.lexsort((rows[1], rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        return [rows[:, rank < nearest]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if len(b)]):
            return
        table = pa.Table.from_batches(batches)
        node = table["node"].to_numpy()
        order = np.argsort(node, kind="stable")
        node, ids, group = node[order], table["id"].to_numpy()[order], table["component"].to_numpy()[order]
        sketch = _rows(table["sketch"].combine_chunks(), np.uint64)[order]
        ones = np.uint64(0x1111111111111111)
        has_near = np.zeros(len(node), bool)
        pairs, held, left, step = [np.zeros((3, 0), np.int64)], 0, np.arange(len(node)), 0
        while len(left):  # compare every row with the one ``step`` further on, as long as that is in the same node
            step += 1
            left = left[left + step < len(node)]
            left = left[node[left + step] == node[left]]
            apart = left[group[left] != group[left + step]]
            for begin in range(0, len(apart), PAIRS):
                a = apart[begin:begin + PAIRS]
                x = sketch[a] ^ sketch[a + step]
                x |= x >> np.uint64(1)
                x |= x >> np.uint64(2)
                distance = np.bitwise_count(x & ones).sum(axis=1, dtype=np.int64)
                near = distance <= limit
                a, distance = a[near], distance[near]
                has_near[a] = has_near[a + step] = True
                if nearest:
                    pairs += [np.stack([a, a + step, distance]), np.stack([a + step, a, distance])]
                    held += len(a)
            if held > 8 * PAIRS:
                pairs, held = closest(pairs), 0
        if not nearest:
            yield pa.RecordBatch.from_arrays([pa.array(node[has_near]), pa.array(ids[has_near])], ["node", "id"])
            return
        a, b, _ = closest(pairs)[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])

    return run


def _linked(percent: int):
    """Links between different groups of a node, found on the full sets: for each member, one to every group it reaches.

    Members of the node's largest group are only compared with the others.
    """
    def of_node(ids: np.ndarray, group: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        begins = np.cumsum(sizes) - sizes
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        groups, which, counts = np.unique(group, return_inverse=True, return_counts=True)
        for i in np.flatnonzero(which != np.argmax(counts)):
            inside = np.zeros(numbers.max() + 1, np.int32)
            inside[numbers[begins[i]:begins[i] + sizes[i]]] = 1
            shared = np.add.reduceat(inside[numbers], begins)
            found = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (group != group[i]))
            yield from ((ids[i], ids[j]) for j in found[np.unique(group[found], return_index=True)[1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if len(b)]):
            return
        table = pa.Table.from_batches(batches).sort_by("node").combine_chunks()
        node, ids, group = (table[c].to_numpy() for c in ("node", "id", "component"))
        lists = table["shingles"].combine_chunks()
        ends, shingles = lists.offsets.to_numpy(), lists.values.to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
        for first, last in zip(bounds[:-1], bounds[1:]):
            links = list(of_node(ids[first:last], group[first:last], [shingles[ends[i]:ends[i + 1]] for i in range(first, last)]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(links, np.int64).T], ["a", "b"])

    return run


def _shingle_sets(shingle_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                shingles, first = Words(part["text"]).shingles(shingle_size)
                sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(sets))], ["id", "shingles"])

    return run


def _sets_of(ids: DataFrame, documents: DataFrame, shingle_size: int) -> DataFrame:
    """The full shingle sets of some documents.

    The ids are written first, so that Spark knows their size and shuffles no texts to find them while they are few.
    """
    ids = written_once(ids.distinct().withColumnRenamed("id", "doc_id").coalesce(8))
    chosen = documents.join(ids, "doc_id", "left_semi")
    return written_once(chosen.mapInArrow(_shingle_sets(shingle_size), "id long, shingles array<long>"))


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    sets = _sets_of(pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")), documents, shingle_size)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("shared", F.size(F.array_intersect("x", "y"))))
    enough = 100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))
    return written_once(both.where(enough).select("a", "b"))


def _several_groups(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """Members of the nodes that hold several groups, with their ``component`` under the links so far."""
    if links is None:
        return members.withColumn("component", F.col("id"))
    grouped = members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = grouped.groupBy("node").agg((F.min("component") != F.max("component")).alias("several")).where("several")
    return written_once(grouped.join(several, "node", "left_semi"))


def _links(sets: DataFrame, documents: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Confirmed links that join every component; pairs already joined through others are left out."""
    members, large = _members(sets)
    members, links, tried = written_once(members), None, None
    for nearest in (*TURNS, None):
        if large is not None and not nearest:
            members = members.unionAll(_across(large, links))
        grouped = _several_groups(members, links)
        dealt = grouped.join(sets.select("id", "sketch"), "id").select("node", "id", "component", "sketch").repartition("node")
        if nearest:
            pairs = dealt.mapInArrow(_near(percent, nearest), "a long, b long").distinct()
            pairs = written_once(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
            new = _confirmed(pairs, documents, shingle_size, percent)
            links, tried = (new, pairs) if links is None else (links.unionAll(new), tried.unionAll(pairs))
    open_members = written_once(dealt.mapInArrow(_near(percent, None), "node long, id long"))
    full = _sets_of(open_members.select("id"), documents, shingle_size)
    rest = open_members.join(grouped, ["node", "id"]).join(full, "id").select("node", "id", "component", "shingles").repartition("node")
    return links.unionAll(rest.mapInArrow(_linked(percent), "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_size: int = 5, percent: int = 80, trees: int = 10) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Letters A-Z count as a-z. A text
    shorter than ``shingle_size`` words is one shingle. Returns one row per document: ``doc_id``,
    ``n_shingles`` (distinct shingles), ``component_id`` (the smallest doc_id that can be reached
    over links) and ``kept`` (whether that is the document itself). Null and wordless texts have no
    shingles and stay alone. ``doc_id`` must be unique and not null.

    Equal sets are always grouped. The trees are random: a pair at the threshold is missed by one tree in 36% of cases
    and by the default ten in fewer than one of 10,000. Documents in nodes that had to be branched further can part
    more often: by all ten trees in about 0.2% of cases after three levels more, and 1% after nine.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    sketches = written_once(documents.mapInArrow(
        _sketches(shingle_size, trees), "doc_id long, n_shingles long, k0 long, k1 long, sketch binary, values binary, nodes array<long>"))
    key = ["n_shingles", "k0", "k1"]
    groups = written_once(sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id")))
    sets = written_once(sketches.withColumnRenamed("doc_id", "id").join(groups.select("id"), "id", "left_semi").select("id", "sketch", "values", "nodes"))
    components = connected_components(written_once(_links(sets, documents, shingle_size, percent)))
    places = groups.join(components, "id", "left").select(*key, F.coalesce("component", "id").alias("group"))
    return (sketches.select("doc_id", *key).join(places, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_copies(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    Rows are told apart by id and text together, so null ids and ids that several texts
    share are handled. Of rows that have both in common one stays. Null and wordless
    texts are like nothing else and stay.
    """
    row = F.xxhash64("doc_id", "text")
    if not documents.groupBy(row).count().where("count > 1").isEmpty():
        documents = documents.dropDuplicates(["doc_id", "text"]).checkpoint()
    found = near_duplicates(documents.select(row.alias("doc_id"), "text"), shingle_size, percent)
    copies = found.where("not kept").select(F.col("doc_id").alias("copy"))
    return documents.join(copies, F.xxhash64(documents["doc_id"], documents["text"]) == copies["copy"], "left_anti")
