"""Near-duplicate documents, by a chosen-path set similarity join.

A document is the set of its distinct word shingles; documents are linked if their
sets' similarity (shared shingles by all shingles) is at least 0.8. Equal sets are
joined first and continue as one. Every set has a sketch of its smallest hashes. In
each of TREES independent trees a set walks down by hashes of its sketch, and the
path so far chooses which hash comes next, so similar sets tend to stay together.

In every node, all sets are compared with one of them, at first the smallest id, then
one drawn at random. That connects nearly all copies, and a node whose sets are all
connected is done. In the others, the sets outside the most common component meet all
sets of the node, whose intersections are counted in full; nodes of more than NODE_SETS
branch on first. Links come from full sets alone.

A document with fewer words than a shingle is one shingle. One without words, or
null, has an empty set and no links. A null doc_id takes no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import connect
from kirana.llm.words import VISIBLE, hash_runs, hash_words, mix, signed, split_words, text_slices
from kirana.session import materialize
from kirana.sources.tables import read_table

TREES = 24
DEPTH = 4
#: How often the sets of a node are compared with one of them before all are.
TURNS = 2
#: Nodes of more sets than this branch on, at most so often.
NODE_SETS = 4096
BRANCHINGS = 3
#: Shingles that a task compares with as many others at once; a set counts as SET_SHINGLES at least.
BLOCK_SHINGLES, SET_SHINGLES = 1 << 20, 512
BUCKETS = 128
#: Of 128 one-bit hashes, sets of similarity 0.8 differ in 13 on average, and almost never in more than these.
DIFFERING_BITS = 32


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, VISIBLE, lower=True)
    hashes = hash_words(words)
    runs = hash_runs(hashes, size)
    bounds = zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
    return [
        np.unique(runs[a : b - size + 1]) if b - a >= size else hash_runs(hashes[a:b], b - a)[: min(1, b - a)]
        for a, b in bounds
    ]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each of BUCKETS equal ranges; an empty range borrows from others, in an order of its own."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)
    at = np.searchsorted(shingles, edges)
    held = np.diff(at, append=len(shingles)) > 0
    values = shingles[np.minimum(at, len(shingles) - 1)]
    empty = np.flatnonzero(~held)
    for turn in range(1, 64 * BUCKETS):
        if not len(empty):
            break
        source = (mix(empty.astype(np.uint64) * np.uint64(8191) + np.uint64(turn)) % np.uint64(BUCKETS)).astype(int)
        found = held[source]
        values[empty[found]] = mix(shingles[at[source[found]]] + np.uint64(turn))
        empty = empty[~found]
    return values


def walk(sketches: np.ndarray, nodes: np.ndarray, steps: int) -> np.ndarray:
    """Where each set arrives from its node: at every step the node chooses which of the sketch's hashes to follow."""
    rows = np.arange(len(sketches))
    for _ in range(steps):
        nodes = mix(nodes + mix(sketches[rows, (nodes % np.uint64(BUCKETS)).astype(int)]))
    return nodes


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and its sketch packed as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], size)
            whole = [(int(np.bitwise_xor.reduce(s)), int(np.add.reduce(mix(s), dtype=np.uint64))) for s in sets]
            both = np.array(whole, np.uint64).reshape(-1, 2)
            packed = [sketch(s).astype("<u8").tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(signed(both[:, 0].copy())),
                    pa.array(signed(both[:, 1].copy())),
                    pa.array(packed, pa.binary()),
                ],
                ["doc_id", "n_shingles", "x", "y", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, x long, y long, sketch binary"
    )


def _nodes(sets: DataFrame, branches: int, steps: int) -> DataFrame:
    """node, doc_id, n_shingles and two longs of one-bit hashes: where the sets arrive from `node` (or the roots, if there is none)."""
    rooted = "node" in sets.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), "<u8").reshape(-1, BUCKETS)
                bits = np.packbits((mix(sketches) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                start = batch["node"].to_numpy().view(np.uint64) if rooted else np.zeros(len(sketches), np.uint64)
                for branch in range(branches):
                    node = walk(sketches, mix(start + np.uint64(branch + 1)), steps)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(node)), batch["doc_id"], batch["n_shingles"], *map(pa.array, bits.T.copy())],
                        ["node", "doc_id", "n_shingles", "p", "q"],
                    )

    kind = sets.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "n_shingles", "sketch", *["node"] * rooted]
    return sets.select(*columns).mapInArrow(run, f"node long, doc_id {kind}, n_shingles long, p long, q long")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = pa.array([signed(s) for s in shingle_sets(batch["text"], size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, shingles array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
    shared = pairs.join(one, "a").join(other, "b").select(
        "a", "b", F.size(F.array_intersect("s", "t")).alias("both"), (F.size("s") + F.size("t")).alias("sum")
    )
    return shared.filter(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def _unconnected(nodes: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Rows of the nodes that hold several components, with the node's size `n`, its blocks and a set `l` drawn from it."""
    rows = nodes.select("node", "doc_id", "n_shingles", "p", "q")
    if groups:
        rows = rows.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        rows = rows.withColumn("component", F.coalesce("component", "doc_id"))
    else:
        rows = rows.withColumn("component", F.col("doc_id"))
    draw = F.xxhash64(F.lit(turn), "node", "doc_id") if turn else F.col("doc_id")
    about = rows.groupBy("node").agg(
        F.min_by(F.struct("doc_id", "p", "q", "component"), draw).alias("l"),
        F.count("*").alias("n"),
        F.ceil(F.sum(F.greatest("n_shingles", F.lit(SET_SHINGLES))) / BLOCK_SHINGLES).alias("blocks"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    return materialize(rows.join(about.filter("least < most").drop("least", "most"), "node"))


def _led(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the one drawn from its node, if they may be similar and are not connected."""
    close = f"bit_count(l.p ^ p) + bit_count(l.q ^ q) <= {DIFFERING_BITS}"
    return (
        rows.filter(f"l.component <> component and {close}")
        .select(F.least("l.doc_id", "doc_id").alias("a"), F.greatest("l.doc_id", "doc_id").alias("b"))
        .distinct()
    )


def intersections(sets: pa.ListArray, some: np.ndarray) -> np.ndarray:
    """How many values each of `some` sets shares with every other set; a set's count with itself means nothing."""
    row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, code, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Values of one set alone are in no intersection.
    held = count[code] > 1
    row, code = row[held], (np.cumsum(count > 1) - 1)[code[held]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    both = np.zeros((len(some), len(sets)), np.float32)
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, 1024):
        part = slice(*np.searchsorted(code, [at, at + 1024]))
        has = np.zeros((len(sets), 1024), np.float32)
        has[row[part], code[part] - at] = 1
        both += has[some] @ has.T
    return both


def _met(rows: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever is similar within each node, found by comparing full sets.

    A node's sets are dealt into blocks, and every two blocks meet in one task.
    """
    sizes = rows.groupBy("node", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    block, other = F.expr("pmod(xxhash64(doc_id), blocks)"), F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = (
        rows.join(main, "node")
        .select("node", "doc_id", (F.col("component") != F.col("main")).alias("outside"), block.alias("i"), other.alias("j"))
        .select("node", "doc_id", "outside", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
        .join(full, "doc_id")
    )

    def run(node: pa.Table) -> pa.Table:
        node = node.combine_chunks()
        sets = node["shingles"].combine_chunks()
        some = np.flatnonzero(node["outside"].to_numpy())
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        both = intersections(sets, some).astype(np.int64)
        linked = np.zeros((len(sets), len(sets)), bool)
        linked[some] = 100 * both >= percent * (sizes[some, None] + sizes - both)
        linked |= linked.T
        # One link leads to each set from another that was reached before.
        ends, reached = [], np.zeros(len(sets), bool)
        for start in some.tolist():
            waiting = [] if reached[start] else [start]
            reached[start] = True
            while waiting:
                at = waiting.pop()
                new = np.flatnonzero(linked[at] & ~reached)
                reached[new] = True
                waiting += new.tolist()
                ends += [(at, to) for to in new.tolist()]
        a, b = np.array(ends, np.int64).reshape(-1, 2).T
        return pa.table({"a": node["doc_id"].take(pa.array(a)), "b": node["doc_id"].take(pa.array(b))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("node", "i", "j").applyInArrow(run, f"a {kind}, b {kind}")


def duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of every document."""
    docs = docs.select("doc_id", "text")
    every = materialize(_sketched(docs, size))
    sets = every.filter("n_shingles > 0 and doc_id is not null")
    first = materialize(sets.groupBy("x", "y").agg(F.min("doc_id").alias("first")))
    distinct = sets.select("doc_id", "n_shingles", "sketch").join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    nodes = _nodes(distinct, TREES, DEPTH)
    several = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    shared = materialize(nodes.join(several.select("node"), "node"))
    members = shared.select("doc_id").distinct()
    full = materialize(_full_sets(docs.join(members, "doc_id", "left_semi"), size))

    left, links, groups = shared, None, None
    for turn in range(TURNS):
        left = _unconnected(left, groups, turn)
        found = _confirm(_led(left), full, percent)
        links = materialize(links.union(found) if links else found)
        groups = connect(links)

    for turn in range(BRANCHINGS + 1):
        left = _unconnected(left, groups, TURNS + turn)
        small = left if turn == BRANCHINGS else left.filter(F.col("n") <= NODE_SETS)
        links = materialize(links.union(_met(small, full, percent)))
        large = left.filter(F.col("n") > NODE_SETS).select("node", "doc_id")
        if turn == BRANCHINGS or large.isEmpty():
            break
        left = materialize(_nodes(large.join(distinct, "doc_id"), 2, 2))

    groups = connect(links)
    named = first.join(groups, first["first"] == groups["id"], "left").select(
        "x", "y", F.coalesce("component", "first").alias("component_id")
    )
    return every.join(named, ["x", "y"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by similarity of their two-word shingles; the first of each group is kept."""
    groups = duplicate_groups(read_table(spark, folder, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
