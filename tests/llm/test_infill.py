"""Fill-in-middle transformation against plain string slicing, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from kirana.llm import infill

TEXTS = ["", None, "a", "né", "<P>", "one <S> two", "<", "<M", "天气 很好 🙂🙂 fine", "P>S>M>" * 40, "é" * 3_000_000]


def expected(doc_id: int | None, text: str) -> tuple:
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(text), "plain", None, None, text
    lo, hi = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:lo], text[lo:hi], text[hi:]
    if d % 100 < 20:
        return len(text), "spm", lo, hi - lo, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", lo, hi - lo, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % 10], "clash") for i in range(400)]
    rows += [(i, TEXTS[10], "clash") for i in (1000, 1001)] + [(None, "without an id", "clash"), (5, TEXTS[5], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)


def test_texts_are_cut_and_put_back(docs):
    both = infill.restore(infill.transform(infill.plan_cuts(docs))).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(both) == docs.count()
    for r in both:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]
    assert {r.form for r in both} == {"plain", "psm", "spm"}
    assert infill.restore(infill.transform(infill.plan_cuts(docs.limit(0)))).count() == 0


def test_documents_job_returns_digests(spark, odd):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = infill.infilled_documents(spark, odd)
    assert rows.columns[-2:] == ["output_sha256", "restored_sha256"]
    for r in rows.collect():
        *cuts, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (*cuts, digest(output), digest(texts[r.doc_id]))
