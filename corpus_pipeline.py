"""Prepare a text corpus for training: filter, remove repeats, decontaminate, encode and decode.

Each stage takes (spark, docs, folder) and returns a DataFrame; `folder` holds the
tables beside the documents (`labels`, `benchmark`). All stages but the last return
the columns of the documents. `run` stores every stage's rows as Parquet under
spark.checkpoint.dir and hands them, read back, to the next, so a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import bpe, decontamination, lines, near_duplicates, quality
from kirana.session import checkpoint_root
from kirana.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is unlike trusted text of their language."""
    judged = quality.judge_quality(docs, read_table(spark, folder, "labels"))
    return docs.join(judged.filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that occurred before out of the texts."""
    left = lines.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = near_duplicates.duplicate_groups(docs).filter("doc_id = component_id")
    return docs.join(groups.select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    judged = decontamination.judge_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(judged.filter("not contaminated").select("doc_id"), "doc_id", "left_semi")


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and the text they decode to."""
    vocabulary = bpe.read_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; the encoded rows."""
    root = posixpath.join(checkpoint_root(spark), f"corpus-{uuid.uuid4()}")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = posixpath.join(root, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
