"""Language of every word, by a linear-chain conditional random field.

A word's features are its letter n-grams (those at its edges are its affixes), its
first and last letters, and the word itself, which learns a lexicon. The chain's
transitions are learned with them, from sequences that switch between languages.
Forward-backward gives each word a probability for each language; a document's
language is the one with the largest mean, which is its score.

Documents that are null or have no letter are `und` with score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kirana.llm.labelled import fold, sample_by_class
from kirana.llm.words import ALNUM, Words, hash_words, split_words, text_slices
from kirana.sources.tables import read_table

#: Labelled documents of each language that the model is fitted on.
SAMPLE_ROWS = 400
#: Words of a training sequence, and the number of sequences.
SEQUENCE, SEQUENCES = 32, 4000
BUCKETS = 1 << 16
BLOCK = 64


def _buckets(values: np.ndarray, kind: int) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15 + 2 * kind)) >> np.uint64(48)).astype(np.int64)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each byte's n-gram (with one byte beyond each edge), the words' first ones, and buckets of whole-word features."""
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(words.starts - first, sizes)
    data = np.concatenate([[0], np.where(ALNUM[words.data], words.data, 0), [0, 0]]).astype(np.uint64)
    grams = data[at] | data[at + 1] << np.uint64(8) | data[at + 2] << np.uint64(16)
    head = data[words.starts + 1] | data[words.starts + 2] << np.uint64(8)
    tail = data[words.ends] | data[words.ends - 1] << np.uint64(8)
    whole = [_buckets(x, k + 1) for k, x in enumerate((head, tail, hash_words(words)))]
    return _buckets(grams, 0), first, np.stack(whole, 1)


def pass_messages(weights: np.ndarray, change: np.ndarray, resets: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Messages along a chain: each is (the one before @ change) * weights, or start * weights where it resets.

    Blocks of the chain are multiplied side by side; only their products are chained.
    """
    count, labels = weights.shape
    blocks = -(-count // BLOCK)
    padded = np.ones((blocks * BLOCK, labels))
    padded[:count] = weights
    cut = np.zeros(blocks * BLOCK, bool)
    cut[:count] = resets
    padded, cut = padded.reshape(blocks, BLOCK, labels), cut.reshape(blocks, BLOCK)
    product = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for j in range(BLOCK):
        fresh = product.sum(2, keepdims=True) * start
        product = np.where(cut[:, j, None, None], fresh, product @ change) * padded[:, j, None, :]
        product = product / product.max((1, 2), keepdims=True)
    message = np.empty((blocks, labels))
    carried = np.full(labels, 1 / labels)
    for b in range(blocks):
        message[b] = carried
        carried = carried @ product[b]
        carried = carried / carried.sum()
    out = np.empty_like(padded)
    for j in range(BLOCK):
        message = np.where(cut[:, j, None], start, message @ change) * padded[:, j]
        message = message / message.sum(1, keepdims=True)
        out[:, j] = message
    return out.reshape(-1, labels)[:count]


@dataclass
class LanguageModel:
    """Weights by bucket and language, and the chain's start and transition scores."""

    languages: list[str]
    grams: np.ndarray
    whole: np.ndarray
    change: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        grams, first, whole = word_features(words)
        sizes = (words.ends - words.starts)[:, None]
        return np.add.reduceat(self.grams[grams], first) / sizes + self.whole[whole].sum(1)

    def probabilities(self, words: Words) -> np.ndarray:
        """For each word, the probability of each language, given all words of its text."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)))
        scores = self.emissions(words)
        weights = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0))
        change = np.exp(self.change - self.change.max())
        begins, ends = np.zeros(len(weights), bool), np.zeros(len(weights), bool)
        filled = words.counts > 0
        begins[words.first[:-1][filled]] = True
        ends[words.first[1:][filled] - 1] = True
        flat = np.ones(len(self.languages))
        ahead = pass_messages(weights, change, begins, flat)
        behind = pass_messages(weights[::-1], change.T, ends[::-1], flat)[::-1]
        both = ahead * behind / weights
        return both / both.sum(1, keepdims=True)


def fit(texts: dict[str, list[str]], seed: int = 7) -> LanguageModel:
    """Fit on sequences that join runs of words of one to several languages."""
    languages = sorted(texts)
    rng = np.random.default_rng(seed)
    split = [[w for t in texts[x] if (w := re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()))] for x in languages]
    usable = [k for k, x in enumerate(split) if x]
    model = LanguageModel(
        languages,
        np.zeros((BUCKETS, len(languages))),
        np.zeros((BUCKETS, len(languages))),
        np.zeros((len(languages), len(languages))),
    )
    if not usable:
        return model
    sequences, labels = [], np.zeros((SEQUENCES, SEQUENCE), int)
    for s in range(SEQUENCES):
        row: list[str] = []
        while len(row) < SEQUENCE:
            label = usable[rng.integers(len(usable))]
            text = split[label][rng.integers(len(split[label]))]
            at, size = rng.integers(len(text)), rng.integers(4, SEQUENCE + 1)
            run = text[at : at + size][: SEQUENCE - len(row)]
            labels[s, len(row) : len(row) + len(run)] = label
            row += run
        sequences.append(" ".join(row))
    words = split_words(pa.array(sequences), ALNUM, lower=True)
    grams, first, whole = word_features(words)
    sizes = words.ends - words.starts
    owner, truth = np.repeat(np.arange(len(sizes)), sizes), labels.ravel()
    right = np.eye(len(languages))[truth]
    pairs = np.zeros_like(model.change)
    np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    past = [np.full(x.shape, 1e-6) for x in (model.grams, model.whole, model.change)]
    for _ in range(40):
        scores = model.emissions(words).reshape(SEQUENCES, SEQUENCE, -1)
        weights, change = np.exp(scores - scores.max(2, keepdims=True)), np.exp(model.change)
        ahead, behind = np.empty_like(weights), np.ones_like(weights)
        ahead[:, 0] = weights[:, 0] / weights[:, 0].sum(1, keepdims=True)
        for t in range(1, SEQUENCE):
            step = (ahead[:, t - 1] @ change) * weights[:, t]
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(SEQUENCE - 2, -1, -1):
            step = (weights[:, t + 1] * behind[:, t + 1]) @ change.T
            behind[:, t] = step / step.sum(1, keepdims=True)
        both = ahead * behind
        error = right - (both / both.sum(2, keepdims=True)).reshape(len(truth), -1)
        joint = ahead[:, :-1, :, None] * change * (weights * behind)[:, 1:, None, :]
        expected = (joint / joint.sum((2, 3), keepdims=True)).sum((0, 1))
        by_gram = (error / sizes[:, None])[owner]
        slopes = (
            np.stack([np.bincount(grams, by_gram[:, k], BUCKETS) for k in range(len(languages))], 1),
            np.stack([np.bincount(whole.ravel(), np.repeat(error[:, k], whole.shape[1]), BUCKETS) for k in range(len(languages))], 1),
            pairs - expected,
        )
        for value, slope, sum_of_squares in zip((model.grams, model.whole, model.change), slopes, past, strict=True):
            sum_of_squares += slope**2
            value += 0.3 * slope / np.sqrt(sum_of_squares)
    return model


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score, and `runs` of words of one language: begin, end (exclusive) and lang."""
    runs_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in text_slices(batches):
            words = split_words(batch["text"], ALNUM, lower=True)
            chances = model.probabilities(words)
            sums = np.concatenate([np.zeros((1, len(names) - 1)), np.cumsum(chances, 0)])
            mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(1, words.counts)[:, None]
            lettered = np.array([any(map(str.isalpha, t or "")) for t in batch["text"].to_pylist()], bool)
            best = mean.argmax(1) if mean.shape[1] else np.zeros(len(mean), int)
            pick = np.where(lettered & (mean.shape[1] > 0), best, len(names) - 1)
            score = np.where(pick < len(names) - 1, np.clip(mean.max(1, initial=0), 0, 1), 0.0)
            label = chances.argmax(1) if len(chances) else np.zeros(0, int)
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            edge = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(row, prepend=-1))
            stop = np.append(edge[1:], len(label))[: len(edge)]
            base = words.first[row[edge]]
            parts = [pa.array(edge - base), pa.array(stop - base), pa.array(names[label[edge]], pa.string())]
            offsets = pa.array(np.searchsorted(edge, words.first).astype(np.int32))
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, ["begin", "end", "lang"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[pick], pa.string()), pa.array(score), runs.cast(runs_type)],
                ["doc_id", "lang_pred", "score", "runs"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, lang_pred string, score double, runs array<struct<begin: long, end: long, lang: string>>",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Label all documents; a quarter of them is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    known = docs.filter(fold(4) != 2)
    model = fit(sample_by_class(known, known, "lang", SAMPLE_ROWS))
    return label_words(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
