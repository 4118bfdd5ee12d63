"""Remove passages that an earlier document already has, found with suffix automata.

A window is `span` consecutive words of a document. Each word covered by a window that
also starts in a document with a smaller id is removed; the input decides, not what is
left of it. From every window, winnowing picks an anchor, the last smallest hash of the
short grams inside; equal windows have equal anchors. A filter of the anchors that
several documents have is sent to all tasks, and passages around those are dealt out by
anchor, so each shard of references meets just the passages that can match it. There,
documents stream in the order of their ids past a suffix automaton of the passages before
them, and its matching statistics show every window that occurred earlier.

Words are separated by ASCII white space and kept as they are. Null and empty texts
have no words. Rows with a repeated id count as one document each, none earlier than
the other. In the automata a word is 32 bits of its hash, a window 416 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import VISIBLE, Words, hash_runs, hash_words, signed, split_words, text_slices, window_anchors
from kirana.sources.tables import read_table

SPAN = 13
GRAM = 5
#: Size of the filter of shared anchors, which is 32 MB at any size of the corpus. The more anchors
#: it holds, the more passages without a partner are shuffled; results stay the same.
FILTER_BITS = 28


class SuffixAutomaton:
    """All runs of the word sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state reached from `at` by `word`, split off if it also stands for longer runs."""
        there = self.next[at][word]
        if self.length[there] == self.length[at] + 1:
            return there
        copy = self._state(self.length[at] + 1, dict(self.next[there]), self.link[there])
        self.link[there] = copy
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, at = self._state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word)
            last = new

    def matches(self, words: list[int]) -> Iterator[int]:
        """Matching statistics: for each word, how many words up to it form a known run."""
        at = size = 0
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                size = self.length[at]
            if word in self.next[at]:
                at, size = self.next[at][word], size + 1
            yield size


class Shard:
    """The passages around one anchor. An automaton is only built once they differ."""

    def __init__(self) -> None:
        self.known: set[bytes] = set()
        self.automaton: SuffixAutomaton | None = None

    def add(self, passages: list[bytes]) -> None:
        for passage in passages:
            if passage not in self.known:
                self.known.add(passage)
                if self.automaton:
                    self.automaton.add(np.frombuffer(passage, "<u4").tolist())

    def repeated(self, passage: bytes, span: int) -> list[tuple[int, int]]:
        """Begin and end of the runs of words that known windows cover."""
        if passage in self.known:
            return [(0, len(passage) // 4)]
        if not self.known:
            return []
        if not self.automaton:
            self.automaton = SuffixAutomaton()
            for other in self.known:
                self.automaton.add(np.frombuffer(other, "<u4").tolist())
        found: list[tuple[int, int]] = []
        for at, size in enumerate(self.automaton.matches(np.frombuffer(passage, "<u4").tolist()), 1):
            if size >= span:
                begin = found.pop()[0] if found and found[-1][1] >= at - span else at - span
                found.append((begin, at))
        return found


def _windows(batch: pa.RecordBatch, span: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their hashes and rows, and the windows' starts and anchors' positions."""
    words = split_words(batch["text"], VISIBLE)
    hashes, row = hash_words(words), np.repeat(np.arange(batch.num_rows), words.counts)
    anchors = window_anchors(hash_runs(hashes, GRAM), span - GRAM + 1)
    starts = np.flatnonzero(np.arange(len(anchors)) + span <= words.row_end()[: len(anchors)])
    return words, hashes, row, starts, anchors[starts]


def _anchors(docs: DataFrame, span: int) -> DataFrame:
    """Anchors, and in how many rows of a slice of texts each is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, hashes, row, _, anchors = _windows(batch, span)
            anchors = np.unique(anchors)
            keys = signed(hash_runs(hashes, GRAM)[anchors]) if len(anchors) else np.zeros(0, np.int64)
            order = np.argsort(keys, kind="stable")
            keys, row = keys[order], row[anchors[order]]
            other = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            rows = np.cumsum(other | np.append(True, row[1:] != row[:-1])[: len(keys)])
            starts = np.flatnonzero(other)
            counts = np.diff(rows[starts], append=rows[-1] + 1 if len(rows) else 0)[: len(starts)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[starts]), pa.array(counts, pa.int32())], ["anchor", "n"])

    return docs.mapInArrow(run, "anchor long, n int")


class AnchorFilter:
    """A bitmap of anchors by the lowest FILTER_BITS of their hash."""

    def __init__(self, anchors: DataFrame):
        place = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1) + 1
        parts = anchors.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
        # Dealt by part first, so that anchors are shuffled and not half-filled bitmaps.
        parts = parts.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
        self.bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
        for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
            self.bits[part - 1] = np.frombuffer(bits, np.uint8)

    def holds(self, anchors: np.ndarray) -> np.ndarray:
        """Whether each anchor may be among those added; certain only if it is not."""
        place = anchors & ((1 << FILTER_BITS) - 1)
        return (self.bits.reshape(-1)[place >> 3] >> (place & 7) & 1).astype(bool)


def _passages(docs: DataFrame, span: int, shared: Broadcast[AnchorFilter]) -> DataFrame:
    """anchor, doc_id, begin and packed words of the windows around each anchor that `shared` may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, hashes, row, starts, anchors = _windows(batch, span)
            keys = signed(hash_runs(hashes, GRAM)[anchors]) if len(anchors) else np.zeros(0, np.int64)
            held = shared.value.holds(keys)
            starts, anchors, keys = starts[held], anchors[held], keys[held]
            edge = np.flatnonzero(np.diff(anchors, prepend=-1))
            begin, end = starts[edge], starts[np.append(edge[1:], len(starts))[: len(edge)] - 1] + span
            codes = hashes.astype("<u4").tobytes()
            packed = [codes[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[edge]),
                    batch["doc_id"].take(pa.array(row[begin])),
                    pa.array(begin - words.first[row[begin]]),
                    pa.array(packed, pa.binary()),
                ],
                ["anchor", "doc_id", "begin", "words"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"anchor long, doc_id {kind}, begin long, words binary")


def _repeats(passages: DataFrame, span: int) -> DataFrame:
    """doc_id, begin and end of runs of words that earlier documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = doc = None
        shard, waiting = Shard(), []
        for batch in batches:
            found = []
            columns = (batch[name].to_pylist() for name in ("anchor", "doc_id", "begin", "words"))
            for key, doc_id, begin, words in zip(*columns, strict=True):
                if key != anchor:
                    shard, waiting = Shard(), []
                elif doc_id != doc:
                    shard.add(waiting)
                    waiting = []
                anchor, doc = key, doc_id
                found += [(doc_id, begin + a, begin + b) for a, b in shard.repeated(words, span)]
                waiting.append(words)
            ids, begins, ends = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch["doc_id"].type), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                ["doc_id", "begin", "end"],
            )

    kind = passages.schema["doc_id"].dataType.simpleString()
    dealt = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "begin")
    return dealt.mapInArrow(run, f"doc_id {kind}, begin long, end long")


def _cut(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by one space, given the row's begins and ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"], VISIBLE)
            change = np.zeros(len(words.starts) + 1, np.int64)
            for name, step in (("begins", 1), ("ends", -1)):
                places = batch[name].fill_null([])
                row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
                np.add.at(change, words.first[row] + places.flatten().to_numpy(), step)
            kept = np.cumsum(change)[:-1] == 0
            count = np.concatenate([[0], np.cumsum(kept)])[words.first]
            data = words.data.tobytes()
            spans = zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)
            left = [data[a:b] for a, b in spans]
            texts = [b" ".join(left[a:b]).decode() for a, b in zip(count[:-1].tolist(), count[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts), pa.array(words.counts - np.diff(count)), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """doc_id, n_words, n_removed and `kept`, the text that is left, of every row."""
    docs = docs.select("doc_id", "text")
    counts = _anchors(docs, span).groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = docs.sparkSession.sparkContext.broadcast(AnchorFilter(counts.filter("n > 1")))
    repeats = _repeats(_passages(docs.filter("doc_id is not null"), span, shared), span)
    places = repeats.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return _cut(docs.join(places, "doc_id", "left"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed, and a digest of the text that is left."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
