"""Text quality by the perplexity of a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of text, so no
word is unknown to it. One pass over all trusted text counts its n-grams, each task its
own first; from then on the counts are aggregated, discounted and joined in Spark, where
every n-gram is one whole number that holds its bytes.

The finished model grows with the trusted text. While it has at most `HELD_GRAMS` n-grams
it is sent to the tasks, which score documents where they lie. A larger one stays in
Spark: each block of documents then fetches the n-grams it needs through a join. Both
give the same perplexities.

A document is kept if its perplexity lies between two quantiles of the trusted
documents of its language. A fifth of the trusted documents stays out of the model,
and gives the upper quantile. A language without trusted documents, null included,
takes the quantiles of all. Null and empty texts have no perplexity and are rejected.
Without any trusted text every n-gram is as likely as any other.

A null doc_id is never trusted. Rows with the same doc_id are judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.labelled import fold, with_ids
from kirana.llm.words import raw_bytes, text_slices
from kirana.session import materialize
from kirana.sources.tables import read_table

#: Bytes of the longest n-grams; up to 7 fit a whole number.
ORDER = 5
#: N-grams of all orders that are sent to the tasks at most, 24 bytes each.
HELD_GRAMS = 4_000_000
#: Trusted documents are kept between these quantiles, widened by SLACK (as a factor of the perplexity).
TAILS = (0.002, 0.998)
SLACK = 1.1


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last `order` bytes up to each byte of each text as one number (0 before a text), and where texts begin."""
    data, at = raw_bytes(texts)
    grams = np.zeros(len(data), np.int64)
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    for back in range(order):
        moved = data[: len(data) - back].astype(np.int64) << (8 * back)
        grams[back:] += np.where(place[back:] >= back, moved, 0)
    return grams, at


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """gram and n, its occurrences in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in text_slices(batches):
            held.append(np.unique(byte_grams(batch["text"], order)[0], return_counts=True))
            if len(held) == 16:
                held = [_merged(held)]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(held)], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, back = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(back, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def _discounted(grams: DataFrame) -> DataFrame:
    """Add `off`: the modified Kneser-Ney discount of each count, from how many n-grams occur one to four times."""
    kinds = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    seen = [float(x) for x in grams.agg(*kinds).first()]
    base = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    off = [
        min(k - 0.05, max(0.05, k - (k + 1) * base * seen[k] / seen[k - 1])) if seen[k - 1] else 0.5 for k in (1, 2, 3)
    ]
    return grams.withColumn("off", F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2]))


def train(trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """The model of all trusted texts: size, gram, p and left, for n-grams of up to `order` bytes.

    `p` is the probability of an n-gram's last byte after the others. `left` is the share
    that bytes seen after the n-gram leave to all others, 1 if none were seen. What stands
    before a text has successors, but null for `p`.
    """
    counts = {order: materialize(count_grams(trusted, order))}
    for size in range(order - 1, 0, -1):
        # A shorter n-gram counts once for each different byte before it.
        shorter = counts[size + 1].groupBy(F.expr(f"gram % {256**size}").alias("gram"))
        counts[size] = materialize(shorter.agg(F.count("*").alias("n")))
    # The empty n-gram: before anything is known, all bytes are as likely.
    below = trusted.sparkSession.range(1).select(F.col("id").alias("gram"), F.lit(1 / 256).alias("p"))
    levels = []
    for size in range(1, order + 1):
        grams = _discounted(counts[size]).withColumns(
            {"context": F.expr("gram div 256"), "suffix": F.expr(f"gram % {256 ** (size - 1)}")}
        )
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"))
        left = contexts.select(F.col("context").alias("gram"), "left")
        levels.append(below.join(left, "gram", "full").withColumn("size", F.lit(size - 1)))
        lower = below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("left") * F.col("lower")
        below = materialize(grams.join(contexts, "context").join(lower, "suffix").select("gram", p.alias("p")))
    levels.append(below.withColumns({"left": F.lit(None).cast("double"), "size": F.lit(order)}))
    model = reduce(DataFrame.unionByName, levels)
    return materialize(model.select("size", "gram", "p", F.coalesce("left", F.lit(1.0)).alias("left")))


class Scorer:
    """Scores texts by a model, or by the part of one that holds all their n-grams."""

    def __init__(self, model: pa.Table):
        size = model["size"].to_numpy()
        order = np.lexsort((model["gram"].to_numpy(), size))
        ends = np.searchsorted(size[order], np.arange(size.max() + 2))
        columns = [model["gram"].to_numpy(), *(np.log(model[c].to_numpy()) for c in ("p", "left"))]
        #: For each size: the n-grams in order, and the logarithms of p and left.
        self.levels = [[c[order[a:b]] for c in columns] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _find(self, size: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.levels[size][0]
        if not len(known):
            return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        return at, known[at] == grams

    def perplexities(self, texts: pa.Array) -> np.ndarray:
        """The perplexity of each text per byte, nan if it is empty."""
        size = len(self.levels) - 1
        grams, begins = byte_grams(texts, size)
        logs = np.zeros(len(grams))
        rest = np.arange(len(grams))
        while len(rest):
            at, found = self._find(size, grams[rest] % 256**size)
            found[found] = ~np.isnan(self.levels[size][1][at[found]])
            logs[rest[found]] += self.levels[size][1][at[found]]
            rest = rest[~found]
            if len(rest):
                # Fall back to the next shorter n-gram, by what the bytes before leave to unseen ones.
                size -= 1
                at, found = self._find(size, grams[rest] // 256 % 256**size)
                logs[rest[found]] += self.levels[size][2][at[found]]
        sums = np.concatenate([[0], np.cumsum(logs)])[begins]
        with np.errstate(invalid="ignore"):
            return np.exp(-np.diff(sums) / np.diff(begins))


def measure(docs: DataFrame, model: DataFrame, held_grams: int = HELD_GRAMS) -> DataFrame:
    """The rows of `docs` with the `perplexity` of their whole text, null if it is empty.

    An input column named perplexity is replaced.
    """
    docs = docs.drop("perplexity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    fields = f"{fields}, perplexity double"

    def scored(batch: pa.RecordBatch, scorer: Scorer) -> pa.RecordBatch:
        found = pa.array(scorer.perplexities(batch["text"]), from_pandas=True)
        return pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "perplexity"])

    if model.count() <= held_grams:
        held = docs.sparkSession.sparkContext.broadcast(Scorer(model.toArrow()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                yield scored(batch, held.value)

        return docs.mapInArrow(run, fields)

    # Each partition becomes a block, which is stored so that it stays the same, and fetches its own n-grams.
    blocks = materialize(docs.select(F.spark_partition_id().alias("_block"), "*"))
    order = model.agg(F.max("size")).first()[0]

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams = np.unique(byte_grams(batch["text"], order)[0])
            for size in range(order, -1, -1):
                # An n-gram's context may end no n-gram of its own in this slice.
                own = np.unique(np.concatenate([grams % 256**size, grams // 256 % 256**size]))
                block = np.full(len(own), batch["_block"][0].as_py(), np.int32)
                columns = [pa.array(block), pa.array(np.full(len(own), size, np.int32)), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["_block", "size", "gram"])

    wanted = blocks.select("_block", "text").mapInArrow(needed, "_block int, size int, gram long").distinct()
    fetched = wanted.join(model, ["size", "gram"]).select("_block", "size", "gram", "p", "left")

    def meet(rows: pa.Table, grams: pa.Table) -> pa.Table:
        scorer = Scorer(grams)
        slices = text_slices(rows.drop_columns(["_block"]).to_batches())
        return pa.Table.from_batches([scored(batch, scorer) for batch in slices])

    return blocks.groupBy("_block").cogroup(fetched.groupBy("_block")).applyInArrow(meet, fields)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, perplexity, its bounds for the document's language, and whether it is kept.

    `labels` has doc_id and quality; documents with quality 1 are trusted.
    """
    trusted = labels.filter("quality = 1").select("doc_id").distinct()
    model = train(with_ids(docs.select("doc_id", "text"), trusted.filter(fold(5) != 0)))
    scored = materialize(measure(docs.select("doc_id", "lang", "text"), model).select("doc_id", "lang", "perplexity"))
    known = scored.join(trusted, "doc_id", "left_semi")
    unseen = F.when(fold(5) == 0, F.col("perplexity"))
    ends = [F.percentile_approx(x, tail, F.lit(10000)) for x, tail in zip(("perplexity", unseen), TAILS, strict=True)]
    ends = [x.alias(name) for x, name in zip(ends, ("least", "most"), strict=True)]
    overall = known.agg(*ends).first()
    by_language = known.filter("lang is not null").groupBy("lang").agg(*ends)
    low = F.coalesce("least", F.lit(overall.least or 0.0)) / SLACK
    high = F.coalesce("most", F.lit(overall.most or float("inf"))) * SLACK
    return scored.join(by_language, "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        low.alias("low"),
        high.alias("high"),
        F.coalesce(F.col("perplexity").between(low, high), F.lit(False)).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by a model of those labelled as good."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
