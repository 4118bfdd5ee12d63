"""Byte-pair encoding and decoding of whole texts through tables of distinct words.

White space always ends a token of this kind of vocabulary, so a text's ids are
its words' ids end to end. Each task splits its texts, encodes every distinct
word once, and puts the ids back by the words' positions; decoding looks every
id up in the table of pieces. Nothing is shuffled.

Null and empty texts have no ids and decode to the empty text. Other columns of
the input are left out, so their names can't clash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import VISIBLE, gather_runs, hash_words, split_words, text_slices
from kirana.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Distinct words a task remembers before it starts a new table.
TABLE_WORDS = 1 << 19


class WordTable:
    """Ids of the distinct words met so far, found by the words' hashes."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        held = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        held[inside] = self.hashes[at[inside]] == hashes[inside]
        return at, held

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        rows = np.arange(len(found)) + len(self.offsets) - 1
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.rows = np.insert(self.hashes, at, hashes), np.insert(self.rows, at, rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin."""
        if len(self.hashes) > TABLE_WORDS:
            self.clear()
        words = split_words(texts, VISIBLE)
        distinct, first, back = np.unique(hash_words(words), return_index=True, return_inverse=True)
        new = ~self.find(distinct)[1]
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self.add(distinct[new], [data[a:b].decode() for a, b in spans])
        ids, at = gather_runs(self.ids, self.offsets, self.rows[self.find(distinct)[0]][back])
        return ids, at[words.first]


def _binary(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).cast(pa.binary())


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, and ids packed as little-endian unsigned 32-bit integers.

    `vocabulary` is the tokenizer file's JSON text, which is sent to the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for batch in text_slices(batches):
            ids, at = table.encode(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(at)), _binary(ids.astype("<u4"), at * 4)],
                ["doc_id", "n_tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The encoded rows with `decoded`: the pieces of their ids, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        pieces = [(tokenizer.id_to_token(i) + " ").encode() for i in range(tokenizer.get_vocab_size())]
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = np.cumsum([0, *map(len, pieces)])
        del tokenizer, pieces  # the table is all that is needed, in every task's memory
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                packed = part["ids"].cast(pa.large_binary())
                ends = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
                ids = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view("<u4")
                text, starts = gather_runs(flat, offsets, ids)
                bounds = starts[(ends - ends[0]) // 4]
                keep = np.ones(len(text), bool)
                keep[bounds[1:][np.diff(bounds) > 0] - 1] = False
                bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
                column = _binary(text[keep], bounds).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded text."""
    vocabulary = read_vocabulary()
    both = decode(encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return both.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
