"""Packing of token sequences into as few training sequences of a fixed length as possible.

Documents become pieces of at most `capacity` tokens. Only the number of pieces of
each length decides how they fit together, so a plan is made from that histogram,
whose size is bounded by the capacity:

1. All patterns of one to three lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares fits how often each pattern is to be used.
3. The fitted counts are rounded and used as far as there are pieces, or the best part of them.
4. What is left goes, longest first, where the least room remains.

The plan says for runs of pieces of one length which sequences take them. Spark
numbers the pieces of each length, and every piece looks up its own place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.bpe import read_vocabulary
from kirana.llm.words import text_slices
from kirana.session import materialize
from kirana.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
#: How a byte-level vocabulary of this kind cuts texts before it joins bytes.
WORD_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
CAPACITY = 2048
#: Token that ends every document.
END = 0
FIT_STEPS = 100
#: Shares of the fitted sequences that a plan may keep.
KEPT_PATTERNS = (1, 0.75, 0.5, 0.25)


def byte_pair_encoder(ranks: str) -> tiktoken.Encoding:
    """An encoder from a rank file's text: on each line a piece in base 64 and its id."""
    pieces = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "pieces",
        pat_str=WORD_PATTERN,
        mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pieces},
        special_tokens=SPECIAL,
    )


def split_documents(docs: DataFrame, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, and the piece's ids packed as little-endian unsigned 32-bit integers.

    A document's ids end with END. Longer ones are cut into pieces of `capacity` ids, of
    which the first may be shorter. Null and empty texts are one piece of one id. Other
    columns are left out; null and repeated doc_ids are kept as they are. `ranks` is the
    rank file's text, which is sent to the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(ranks)
        end = np.array([END], "<u4")
        for batch in text_slices(batches):
            found = []
            for text in batch["text"]:
                found += [encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end]
            ids = np.concatenate(found).astype("<u4", copy=False)
            at = np.cumsum([0, *map(len, found)])[::2]
            counts = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            ends = at[1:][row] - (counts[row] - 1 - piece) * capacity
            begins = np.append(0, ends[:-1])
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(begins - at[row]),
                    pa.array(ends - begins),
                    packed.cast(pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, fields)


def full_patterns(present: np.ndarray) -> np.ndarray:
    """All rows of three falling lengths, 0 for none, that occur and add up to the largest possible length."""
    capacity = len(present) - 1
    usable = present.copy()
    usable[0] = True
    low, middle = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1), indexing="ij")
    high = capacity - low - middle
    fits = (low <= middle) & (middle <= high) & usable[low] & usable[middle] & usable[high]
    return np.stack([high[fits], middle[fits], low[fits]], 1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradients."""
    width = len(counts)

    def used(repeats: np.ndarray) -> np.ndarray:
        sums = sum(np.bincount(part, repeats, width) for part in patterns.T)
        sums[0] = 0
        return sums

    def gathered(rest: np.ndarray) -> np.ndarray:
        return rest[patterns].sum(1)

    # Each pattern's step is scaled by how many patterns share its lengths.
    sharing = used(np.ones(len(patterns)))
    scale = 1 / np.maximum(1, gathered(sharing))
    fitted = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        moved = np.maximum(0, ahead + scale * gathered(np.append(0, (counts - used(ahead))[1:])))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - fitted)
        fitted, pace = moved, faster
    return fitted


def _round_repeats(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Whole repeats that keep the running total, as far as `left` has pieces; takes them out of `left`."""
    total = np.floor(np.cumsum(repeats) + 0.5)
    whole = np.diff(total, prepend=0).astype(np.int64)
    groups = []
    for at in np.flatnonzero(whole):
        parts = [p for p in patterns[at].tolist() if p]
        times = min([int(whole[at]), *(int(left[p]) // parts.count(p) for p in parts)])
        if times:
            for p in parts:
                left[p] -= times
            groups.append((times, parts))
    return groups


def _fit_rest(left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Sequences for the remaining pieces: longest first, each where the least room remains."""
    capacity = len(left) - 1
    by_room: list[list[tuple[int, list[int]]]] = [[] for _ in left]
    has_room = np.zeros(len(left), bool)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = length + int(has_room[length:].argmax())
            if has_room[room]:
                times, parts = by_room[room].pop()
                taken = min(times, count)
                if taken < times:
                    by_room[room].append((times - taken, parts))
                has_room[room] = bool(by_room[room])
                placed = [(taken, [*parts, length])]
                count -= taken
            else:
                each = min(capacity // length, count)
                placed = [(count // each, [length] * each)]
                count %= each
            for times, parts in placed:
                room = capacity - sum(parts)
                by_room[room].append((times, parts))
                has_room[room] = True
    return [group for groups in by_room for group in groups]


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """How many sequences take pieces of which lengths; `counts[n]` is the number of pieces of length n.

    Where many pieces are longer than half a sequence, the short ones are needed to fill up
    theirs. So plans that keep only the patterns with the longest pieces are tried too.
    """
    left = np.asarray(counts, np.int64).copy()
    patterns = full_patterns(left > 0)
    fitted = _round_repeats(patterns, fit_repeats(patterns, left), left) if len(patterns) else []
    if not fitted:
        return _fit_rest(left)
    fitted.sort(key=lambda group: -group[1][0])
    until = np.cumsum([times for times, _ in fitted])
    plans = []
    for share in KEPT_PATTERNS:
        kept = int(np.searchsorted(until, share * until[-1])) + 1
        rest = left.copy()
        for times, parts in fitted[kept:]:
            np.add.at(rest, parts, times)
        plans.append(fitted[:kept] + _fit_rest(rest))
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _places(groups: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """Runs of pieces of one length: length, first (number of the run's first piece), sequence, offset."""
    times = np.array([n for n, _ in groups], np.int64)
    sizes = np.array([len(parts) for _, parts in groups], np.int64)
    length = np.array([p for _, parts in groups for p in parts], np.int64)
    offset = np.concatenate([np.zeros(0, np.int64), *(np.cumsum([0, *parts[:-1]]) for _, parts in groups)])
    count, sequence = np.repeat(times, sizes), np.repeat(np.cumsum(times) - times, sizes)
    order = np.argsort(length, kind="stable")
    length, count = length[order], count[order]
    before = np.cumsum(count) - count
    first = before - before[np.searchsorted(length, length)]
    return {"length": length, "first": first, "sequence": sequence[order], "offset": offset[order]}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of `pieces` with the sequence_id that takes them and their offset in it.

    `pieces` has a column `length` of whole numbers from 1 to `capacity`; others are
    refused. An input column named sequence_id or offset is replaced.
    """
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = materialize(
        pieces.select(
            F.struct(*kept).alias("piece"),
            F.col("length").cast("long").alias("length"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    stored = stored.withColumn("part", F.shiftright("row", 33))
    counts = stored.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    # One row for each length that fits, and one for all others.
    fitting = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, number in counts.groupBy(fitting.alias("length")).agg(F.sum("pieces")).collect():
        histogram[length] = number
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram)))  # bounded by the capacity

    # A piece's number among those of its length: those in earlier parts, then those before it in its own part.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("earlier"))
    here = Window.partitionBy("length", "part").orderBy("row")
    numbered = (
        stored.withColumn("here", F.row_number().over(here) - 1)
        .join(counts, ["length", "part"])
        .select("piece", "length", (F.col("earlier") + F.col("here")).alias("number"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = places.value
        keys = (runs["length"] << 48) + runs["first"]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.searchsorted(keys, (length << 48) + number, "right") - 1
            sequence = runs["sequence"][at] + number - runs["first"][at]
            yield pa.RecordBatch.from_arrays(
                [batch["piece"], pa.array(sequence), pa.array(runs["offset"][at])], ["piece", "sequence_id", "offset"]
            )

    kind = numbered.schema["piece"].dataType.simpleString()
    return numbered.mapInArrow(run, f"piece {kind}, sequence_id long, offset long").select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens; digests instead of the ids."""
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = split_documents(read_table(spark, folder, "documents"), ranks)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
