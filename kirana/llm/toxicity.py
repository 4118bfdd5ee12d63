"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on toxic
text, which adds to the ordinary dictionary the words that toxic text uses in
many more contexts than ordinary text does. Every window of a text is compressed
with both. The bytes that the toxic dictionary saves, at most in a window and on
average, give the score through a logistic curve calibrated on other labelled rows.

Null and empty texts are scored as text without toxic words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.labelled import fold, sample_by_class
from kirana.llm.words import text_slices
from kirana.sources.tables import read_table

#: Labelled documents of each class that the dictionaries and the calibration are fitted on.
SAMPLE_ROWS = 2000
WINDOW, OVERLAP = 48, 16
LEVEL = 9
DICTIONARY_BYTES = 8192
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _windows(text: str | None) -> list[bytes]:
    data = (text or "").encode().lower()
    return [data[at : at + WINDOW + OVERLAP] for at in range(0, max(1, len(data)), WINDOW)]


def _contexts(texts: list[str]) -> Counter[bytes]:
    """For each word beginning, the different words that it first follows in a text; copies add nothing."""
    pairs = set()
    for text in texts:
        words = WORD.findall(text.encode().lower())
        first = {}
        for before, word in zip(words[-2::-1], words[:0:-1], strict=True):
            first.update((word[:n], before) for n in range(4, min(len(word), 12) + 1))
        pairs.update(first.items())
    return Counter(beginning for beginning, _ in pairs)


def marking_stems(usual: Counter[bytes], marked: Counter[bytes], texts: tuple[int, int]) -> list[bytes]:
    """Word beginnings found in far more contexts in toxic texts than in ordinary ones, most frequent first.

    Of beginnings that continue each other, the longest that still has most of the occurrences is kept.
    """
    rate = (texts[0] + 1) / (texts[1] + 1)
    strong = {w: n for w, n in marked.items() if n >= 3 and n * rate > 8 * (usual[w] + 0.5)}
    longer = {w[:-1] for w, n in strong.items() if n >= 0.8 * strong.get(w[:-1], n + 1)}
    stems = [w for w in strong if w not in longer]
    stems = sorted((w for w in stems if not any(w != x and w.startswith(x) for x in stems)), key=lambda w: (-strong[w], w))
    # Stems much rarer than the leading ones would save bytes in ordinary text as often as in toxic text.
    return [w for w in stems if 10 * strong[w] >= strong[stems[0]]]


@dataclass
class ToxicityModel:
    """Both dictionaries, and the weights of the bytes saved."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
            )
            held.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))
        return made

    def features(self, texts: list[str | None]) -> np.ndarray:
        ordinary, toxic = self.compressors()
        rows = []
        for text in texts:
            saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in _windows(text)])
            rows.append((1.0, math.log1p(max(0, saved.max())), math.log1p(8 * max(0.0, saved.mean()))))
        return np.array(rows).reshape(-1, 3)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def fit(ordinary: list[str], toxic: list[str], share: float) -> ToxicityModel:
    """Train both dictionaries on two thirds of the texts and calibrate on the rest.

    `share` is the part of toxic rows among labelled ones. Without texts of one
    class every score is 0 or 1.
    """
    if not ordinary or not toxic:
        return ToxicityModel(b"", b"", np.array([30.0 if toxic else -30.0, 0, 0]))
    learn = [[t for i, t in enumerate(x) if i % 3] or x for x in (ordinary, toxic)]
    terms = marking_stems(*map(_contexts, learn), (len(learn[0]), len(learn[1])))
    samples = [w for t in learn[0] for w in _windows(t)]
    try:
        base = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        base = b"".join(samples)[:DICTIONARY_BYTES]
    extra = b" ".join(terms)[: DICTIONARY_BYTES // 2]
    model = ToxicityModel(base, b" " + extra + b" " + base, np.zeros(3))
    held = [[t for i, t in enumerate(x) if i % 3 == 0] for x in (ordinary, toxic)]
    x = model.features(held[0] + held[1])
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    weight = np.where(y == 1, share / max(1, len(held[1])), (1 - share) / max(1, len(held[0])))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-4 * model.weights
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(3)
        model.weights = model.weights + np.linalg.solve(curve, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most `rows` documents of each class; `labels` has doc_id and toxic (0 or 1)."""
    texts = sample_by_class(docs, labels, "toxic", rows)
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit(texts.get(0, []), texts.get(1, []), share or 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every row, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.scores(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of the labelled ones is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").filter(fold(5) != 0))
    return score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
