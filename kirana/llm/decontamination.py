"""Find documents that hold passages of benchmark items, by winnowing.

A window is `span` consecutive words of an item; an item with fewer words is one
window of its own length. From every run of words as long as a window, winnowing
keeps the last smallest hash of the short grams inside, so a document and an item
that share a whole window share that fingerprint. Fingerprints are joined first;
only documents with a hit are read again, and only their windows around a hit are
compared whole, as 128-bit hashes.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
Null texts and null items have no words. A document without words has no hits.
Items with equal text count one by one; an item id given twice counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import (
    ALNUM,
    Words,
    hash_runs,
    hash_words,
    signed,
    split_words,
    text_slices,
    window_anchors,
)
from kirana.sources.tables import read_table

SPAN = 13
GRAM = 5
SECOND_SEED = 0x369DEA0F31A53F85


def _windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows of `length` words, their anchors' positions, and fingerprints by position."""
    gram = min(GRAM, length)
    grams = hash_runs(hashes, gram, 2 * length + 1)
    anchors = window_anchors(grams, length - gram + 1)
    starts = np.flatnonzero(np.arange(len(anchors)) + length <= words.row_end()[: len(anchors)])
    return starts, anchors[starts], grams


def _item_windows(items: DataFrame, span: int) -> DataFrame:
    """item_id, length, fingerprint and both hashes of every window of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"], ALNUM, lower=True)
            hashes, row = hash_words(words), np.repeat(np.arange(batch.num_rows), words.counts)
            own = np.minimum(words.counts, span)
            for length in np.unique(own[own > 0]).tolist():
                starts, anchors, grams = _windows(words, hashes, length)
                mine = own[row[starts]] == length
                starts, anchors = starts[mine], anchors[mine]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["item_id"].take(pa.array(row[starts])),
                        pa.array(np.full(len(starts), length, np.int32)),
                        pa.array(signed(grams[anchors])),
                        pa.array(signed(hash_runs(hashes, length)[starts])),
                        pa.array(signed(hash_runs(hashes, length, SECOND_SEED)[starts])),
                    ],
                    ["item_id", "length", "fingerprint", "a", "b"],
                )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        run, f"item_id {kind}, length int, fingerprint long, a long, b long"
    )


def _fingerprints(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """doc_id and each fingerprint of its text, for windows of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"], ALNUM, lower=True)
            hashes, row = hash_words(words), np.repeat(np.arange(batch.num_rows), words.counts)
            for length in lengths:
                starts, anchors, grams = _windows(words, hashes, length)
                anchors = np.unique(anchors)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row[anchors])), pa.array(signed(grams[anchors]))],
                    ["doc_id", "fingerprint"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _hit_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Windows whose anchor is among the row's `hits`: doc_id, begin, end and both hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"], ALNUM, lower=True)
            hashes, row = hash_words(words), np.repeat(np.arange(batch.num_rows), words.counts)
            hits = np.unique(batch["hits"].flatten().to_numpy())
            for length in lengths:
                starts, anchors, grams = _windows(words, hashes, length)
                starts = starts[np.isin(signed(grams[anchors]), hits)]
                begin = starts - words.first[row[starts]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(row[starts])),
                        pa.array(begin),
                        pa.array(begin + length),
                        pa.array(signed(hash_runs(hashes, length)[starts])),
                        pa.array(signed(hash_runs(hashes, length, SECOND_SEED)[starts])),
                    ],
                    ["doc_id", "begin", "end", "a", "b"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "hits").mapInArrow(
        run, f"doc_id {kind}, begin long, end long, a long, b long"
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Documents that share a window with an item: doc_id, n_hit (words inside shared windows), item_ids."""
    windows = _item_windows(items, span)
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most `span` rows
    prints = windows.select("fingerprint").distinct()
    hits = (
        _fingerprints(docs, lengths)
        .join(prints, "fingerprint", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("fingerprint").alias("hits"))
    )
    shared = _hit_windows(docs.select("doc_id", "text").join(hits, "doc_id"), lengths).join(
        windows.groupBy("a", "b").agg(F.collect_set("item_id").alias("items")), ["a", "b"]
    )
    # Windows are read from left to right; each adds the words that none before it has covered.
    add = """aggregate(array_sort(collect_set(struct(begin, end))), struct(0L as upto, 0L as n),
        (s, w) -> struct(greatest(s.upto, w.end) as upto,
                         s.n + greatest(0L, w.end - greatest(s.upto, w.begin)) as n), s -> s.n)"""
    covered = shared.groupBy("doc_id").agg(F.expr(add).alias("n_hit"))
    found = (
        shared.select("doc_id", F.explode("items").alias("item_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return covered.join(found, "doc_id")


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id and n_words of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = split_words(batch["text"], ALNUM, lower=True).counts
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts)], ["doc_id", "n_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long")


def judge_contamination(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids, contaminated (a twentieth of its words or more is hit)."""
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        count_words(docs)
        .join(benchmark_overlap(docs, items, span), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    judged = judge_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )
