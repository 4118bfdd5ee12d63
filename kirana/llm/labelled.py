"""Bounded samples of labelled documents for fitting classifiers, and their folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The row's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


#: Ids that are sent to the tasks at most; more are joined by id.
HELD_IDS = 2_000_000


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `ids`; a few ids are looked up where the rows lie, not shuffled to."""
    few = ids.count() <= HELD_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def sample_by_class(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> dict[object, list[str]]:
    """Texts of at most `rows` documents of each class, drawn by a hash of their ids.

    `labels` has doc_id and `label`. Only the drawn rows' texts reach the driver;
    classes are the label's distinct values. Rows without id, text or label are left out.
    """
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    texts = docs.select("doc_id", "text").filter("text is not null")
    drawn = {}
    for (value,) in usable.select(label).distinct().orderBy(label).collect():
        ids = usable.filter(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        found = texts.join(F.broadcast(ids), "doc_id").orderBy("doc_id").select("text")
        drawn[value] = [r.text for r in found.collect()]
    return drawn
