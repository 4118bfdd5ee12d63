"""Packing of token sequences, on texts and lengths made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.llm import bpe, packing

TEXTS = {
    1: "Some words, it's 12 of them!",
    2: None,
    3: "",
    4: " \n\t  ",
    5: "a  b   c\n\n  d  e 　 f  g  ",
    6: "x<|endoftext|>  <|endoftext|> y",
    7: " ".join(random.Random(1).choices(["río", "größe", "it'll", "天气", "don't", "#!?", "99"], k=20_000)),
    8: "z" * 50_000 + " " * 5_000,
}


@pytest.fixture(scope="module")
def ranks() -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


@pytest.fixture(scope="module")
def docs(spark):
    """The texts twice, with a column named like one of the results."""
    rows = [(i, t, "clash") for i, t in TEXTS.items()] * 2
    return spark.createDataFrame([*rows, (None, "no id", "clash")], "doc_id long, text string, length string")


def test_pieces_hold_the_ids_of_the_tokenizers_library(docs, ranks):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    found: dict[int, list] = {}
    for row in packing.split_documents(docs.limit(len(TEXTS)), ranks, 100).collect():
        found.setdefault(row.doc_id, []).append(row)
    for doc_id, text in TEXTS.items():
        want = [*library.encode(text or "", add_special_tokens=False).ids, packing.END]
        pieces = sorted(found[doc_id], key=lambda r: r.piece)
        assert [r.length for r in pieces[1:]] == [100] * (len(pieces) - 1)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == want


def test_every_piece_has_a_place_of_its_own(spark, docs, ranks):
    pieces = packing.split_documents(docs, ranks, 100)
    packed = packing.pack(pieces, 100).collect()
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in packed) == Counter(
        (r.doc_id, r.piece, bytes(r.ids)) for r in pieces.collect()
    )
    sequences: dict[int, list] = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 100
    assert len(sequences) <= -(-sum(r.length for r in packed) // 100) + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_pieces_that_fit_nowhere_are_refused(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(spark.createDataFrame([(5,), (11,), (None,)], "length int"), 10)


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_all_pieces_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(20, 300))
    counts = rng.poisson(rng.uniform(0, 30), capacity + 1) * (rng.random(capacity + 1) < 0.6)
    counts[0] = 0
    used = np.zeros(capacity + 1, int)
    sequences = 0
    for times, parts in packing.plan_sequences(counts):
        assert times > 0
        assert sum(parts) <= capacity
        np.add.at(used, parts, times)
        sequences += times
    assert (used == counts).all()
    assert sequences <= 1.05 * max(-(-(counts * np.arange(capacity + 1)).sum() // capacity), counts[capacity // 2 + 1 :].sum()) + 1


def test_fitted_patterns_explain_a_histogram_made_of_patterns():
    patterns = packing.full_patterns(np.ones(31, bool))
    assert {tuple(p) for p in patterns.tolist()} == {
        (a, b, 30 - a - b) for a in range(31) for b in range(31) if 30 >= a >= b >= 30 - a - b >= 0
    }
    counts = np.zeros(31)
    repeats = np.random.default_rng(1).integers(0, 50, len(patterns))
    for part in patterns.T:
        np.add.at(counts, part, repeats)
    counts[0] = 0
    fitted = packing.fit_repeats(patterns, counts, 2000)
    got = sum(np.bincount(part, fitted, 31) for part in patterns.T)
    assert fitted.min() >= 0
    assert np.abs(got - counts)[1:].max() < 0.01 * counts.max()


def test_documents_job_returns_digests(spark, odd):
    rows = packing.packed_documents(spark, odd)
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert rows.filter("piece = 0").count() == docs.count()
    empty = rows.join(docs.filter("text is null"), "doc_id").select("length", "ids_crc32").distinct()
    assert [tuple(r) for r in empty.collect()] == [(1, spark.range(1).select(F.crc32(F.lit(bytes(4)))).first()[0])]
