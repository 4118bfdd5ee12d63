"""The text operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kirana.llm import (
    bpe,
    decontamination,
    language,
    lines,
    near_duplicates,
    neighbours,
    quality,
    repeated_spans,
    shards,
    toxicity,
    words,
)

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string"


def invented_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, ties, a long text, and empty ones."""
    base, other = invented_words(1, 120), invented_words(2, 300)
    near = base[:50] + ["changed"] + base[51:]
    rows = {
        3: " ".join(base),
        1: " ".join(base),
        7: " ".join(near),
        8: " ".join(other[:40] + base[20:45] + other[40:90]),
        9: "\t".join(other[200:]) + "\n" + " ".join(base[:13]),
        10: None,
        11: "",
        12: " \n ",
        13: "one",
        14: "one",
        15: "same " * 400,
        16: " ".join(invented_words(5, 30_000)),
        17: "İstanbul's ÉCOLE é <|endoftext|> 12345  x",
    }
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns named like the operators' results."""
    return spark.createDataFrame([(i, t, "xx", 0, "clash") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_spans_match_a_scan_of_all_windows(docs, none, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_spans.remove_repeats(docs).collect()}
    seen: dict[tuple, int] = {}
    for doc_id in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), doc_id) < doc_id:
                gone.update(range(at, at + 13))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert got[doc_id] == (len(words), len(gone), left)
    assert repeated_spans.remove_repeats(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(docs, size=2).collect()}
    sets = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    sets = {i: set(zip(w, w[1:], strict=False)) or {tuple(w)} - {()} for i, w in sets.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.duplicate_groups(none).count() == 0


def test_near_duplicates_are_linked_across_the_blocks_of_a_node(spark, monkeypatch):
    # Made-up copies of one text with 1 to 12 of 150 words changed: some are similar enough to others, some are not.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 8 * near_duplicates.SET_SHINGLES)
    base, rng, rows = invented_words(7, 150), random.Random(7), []
    for i in range(40):
        words = list(base)
        for at in rng.sample(range(150), 1 + i % 12):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = {i: set(zip(t.split(), t.split()[1:], strict=False)) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert 1 < len(set(group.values())) < 40
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_intersections_are_counted_in_full():
    # More shared values than are counted at once.
    sets = [range(3000), range(1500, 4000), [], [7], range(5000, 5010)]
    some = np.array([1, 2, 3])
    both = near_duplicates.intersections(pa.array([list(s) for s in sets], pa.list_(pa.int64())), some)
    for row, one in enumerate(some):
        for other in set(range(len(sets))) - {one}:
            assert both[row, other] == len(set(sets[one]) & set(sets[other]))


def test_contamination_finds_short_and_long_items(spark, docs, none, texts):
    shouted = re.sub("[a-z]", lambda letter: letter[0].upper(), texts[3]).split()
    items = [(1, " ".join(shouted[5:30])), (2, "One!"), (3, None), (4, ""), (5, "one")]
    items = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.judge_contamination(docs, items).collect()}
    assert (got[13].n_words, got[13].n_hit, sorted(got[13].item_ids), got[13].contaminated) == (1, 1, [2, 5], True)
    assert (got[10].n_words, got[10].n_hit, got[10].contaminated) == (0, 0, False)
    assert (got[3].n_hit, got[3].item_ids, got[3].contaminated) == (25, [1], True)
    assert got[8].n_hit == 0  # ten words of item 1 are fewer than a window
    assert decontamination.judge_contamination(none, items).count() == 0
    assert decontamination.judge_contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_shards_are_contiguous_and_balanced(spark, none):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    placed = shards.shard_by_bytes(rows, 8).orderBy("doc_id").collect()
    assert [r.shard for r in placed] == sorted(r.shard for r in placed)
    sizes = [sum(r["size"] for r in placed if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in placed)
    for s in range(8):
        assert [r.slot for r in placed if r.shard == s] == list(range(sum(r.shard == s for r in placed)))
    assert shards.shard_by_bytes(none).count() == 0


def test_encoding_equals_the_library(docs, none, texts):
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(none, vocabulary).count() == 0


def test_the_pipeline_decodes_what_it_encodes(spark, docs):
    vocabulary = bpe.read_vocabulary()
    decoded = {r.doc_id: r.decoded for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()}
    assert {r.doc_id: r.decoded for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()} == decoded


def test_neighbours_agree_with_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # more equal vectors than an answer holds
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    found = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:20]
        found += len(set(best) & set(got[q]))
    assert len(got) == 30
    assert found >= 0.95 * 600


def test_repeated_lines_leave_the_first_occurrence(spark, none):
    long = " ".join(invented_words(8, 60))
    rows = [(1, f"short\n{long}\n{long}"), (2, f"{long.upper()}\nother"), (3, None), (4, "")]
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: f"short\n{long}", 2: "other", 3: None, 4: ""}
    assert lines.drop_repeated_lines(none).count() == 0


def test_short_and_unspaced_lines_repeat_too_but_blank_ones_stay(spark):
    rows = [(1, "Read more\n\n今天天气很好\n---"), (2, "read more\n\n \n今天天气很好\nnew\n---")]
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: rows[0][1], 2: "\n \nnew"}


def test_near_copies_of_lines_are_found_up_to_a_tenth_of_their_words(spark):
    """Invented lines, each followed by one with as many words changed, added or left out as allowed, or by one more."""
    rng = random.Random(5)
    vocabulary = sorted(set(invented_words(6, 3000)))
    rows, near = [], set()
    for size in (5, 8, 12, 19, 20, 29, 30, 45, 99, 150):
        for i in range(40):
            line = rng.choices(vocabulary, k=size)
            edits = max(1, size // 10) + i % 2
            changed = list(line)
            for at in sorted(rng.sample(range(size), edits), reverse=True):
                changed[at : at + 1] = [[f"new{at}"], [f"new{at}"], []][rng.randrange(3) if i % 4 == 0 and size > 5 else 0]
            near |= {len(rows)} if i % 2 == 0 else set()
            rows.append((len(rows), " ".join(line) + "\n" + " ".join(changed)))
    found = {r.doc_id for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= near
    assert len(found) >= 0.98 * len(near)
    assert {i for i in near if len(rows[i][1].split("\n")[0].split()) < 20} <= found


def test_a_line_has_few_parts_however_long_it_is(spark):
    rows = [(size, " ".join(f"w{i}" for i in range(size))) for size in (4, 5, 17, 19, 20, 60, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = lines.split_lines(docs).select(F.xxhash64("content").alias("key"), F.struct("doc_id", "line").alias("first"), F.lit(1).alias("n"))
    parts = {r["size"]: r["count"] for r in lines.common_parts(docs, distinct).groupBy("size").count().collect()}
    assert set(parts) == {5, 17, 19, 20, 60, 900}
    assert max(parts.values()) <= 14


def test_copies_of_a_common_line_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(lines, "COMMON", 3)
    rows = [(i, "one line that many of the documents have\nown line") for i in range(6)]
    rows.append((6, "one line that most of the documents have"))
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {0: rows[0][1]} | dict.fromkeys(range(1, 7), "")


def test_lines_that_share_only_a_passage_are_not_paired(spark, monkeypatch):
    paired = []
    confirmed = lines._confirmed

    def counted(pairs, texts):
        paired.append(pairs.count())
        return confirmed(pairs, texts)

    monkeypatch.setattr(lines, "_confirmed", counted)
    common = " ".join(invented_words(11, 15))
    rows = [(i, f"{common} " + " ".join(f"own{i}x{at}" for at in range(25))) for i in range(60)]
    rows.append((60, rows[0][1] + " more"))
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found] == [60]
    assert 1 <= sum(paired) <= 2


def test_lines_are_searched_by_spark_functions_alone(spark, monkeypatch):
    plans, materialize = [], lines.materialize

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(lines, "materialize", stored)
    line = " ".join(invented_words(12, 30))
    found = lines.repeated_lines(spark.createDataFrame([(1, line), (2, f"{line} more")], "doc_id long, text string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert [r.doc_id for r in found.collect()] == [2]
    assert not [plan for plan in plans if "InArrow" in plan or "EvalPython" in plan]


def test_a_large_group_of_near_copies_gives_few_links(spark, monkeypatch):
    """Invented copies of one line with 3 or 4 of 60 words changed; 6 changes between two of them are allowed."""
    linked, connect = [], lines.connect

    def counted(links):
        linked.append(links.count())
        return connect(links)

    monkeypatch.setattr(lines, "connect", counted)
    rng, line, rows = random.Random(6), invented_words(13, 60), []
    for i in range(600):
        changed = list(line)
        for at in rng.sample(range(60), 3 + i % 2):
            changed[at] = f"own{i}x{at}"
        rows.append((i, " ".join(changed)))
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == 599
    assert linked[-1] < 12 * len(rows)


def test_texts_are_worked_on_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 100_000] * 50})
    slices = [part.num_rows for part in words.text_slices([batch])]
    assert sum(slices) == 50
    assert max(slices) <= 6


def test_languages_of_mixed_texts():
    """Two invented languages with letters of their own."""
    rng = random.Random(4)
    say = {k: [" ".join("".join(rng.choices(a, k=5)) for _ in range(40)) for _ in range(30)] for k, a in (("p", "abcd"), ("q", "wxyz"))}
    model = language.fit(say)
    import pyarrow as pa

    from kirana.llm.words import ALNUM, split_words

    words = split_words(pa.array([say["p"][0] + " " + say["q"][0], ""]), ALNUM)
    best = model.probabilities(words).argmax(1)
    assert (best == np.repeat([0, 1], 40)).mean() > 0.95


def test_classifiers_on_held_out_documents(spark, sf001, odd):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    toxic = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id")
    assert toxic.filter("predicted = toxic").count() > 0.9 * toxic.count()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    said = language.document_languages(spark, sf001).filter("held_out").join(docs.filter("lang is not null"), "doc_id")
    assert said.filter("lang = lang_pred").count() > 0.95 * said.count()
    judged = quality.document_quality(spark, sf001).join(labels, "doc_id")
    assert judged.filter("quality = 1 and kept").count() > 0.95 * judged.filter("quality = 1").count()
    assert judged.filter("quality = 0 and not kept").count() > 0.7 * judged.filter("quality = 0").count()
    for job in (toxicity.document_toxicity, language.document_languages, quality.document_quality):
        assert job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
