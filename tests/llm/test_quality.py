"""The perplexity model against a plain Python one, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from kirana.llm import quality

ORDER = 3


def plain_model(texts: list[bytes]):
    """Interpolated modified Kneser-Ney, written with dictionaries; gives a text's perplexity."""
    grams = Counter()
    for text in texts:
        padded = bytes(ORDER - 1) + text
        grams.update(padded[i : i + ORDER] for i in range(len(text)))
    counts = {ORDER: grams}
    for size in range(ORDER - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    discounts, totals, freed = {}, defaultdict(int), defaultdict(float)
    for size, held in counts.items():
        seen = [sum(n == k for n in held.values()) for k in (1, 2, 3, 4)]
        base = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
        discounts[size] = [
            min(k - 0.05, max(0.05, k - (k + 1) * base * seen[k] / seen[k - 1])) if seen[k - 1] else 0.5 for k in (1, 2, 3)
        ]
        for gram, n in held.items():
            totals[gram[:-1]] += n
            freed[gram[:-1]] += discounts[size][min(n, 3) - 1]

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        lower, context = chance(gram[1:]), gram[:-1]
        if context not in totals:
            return lower
        n = counts[len(gram)].get(gram, 0)
        own = n - discounts[len(gram)][min(n, 3) - 1] if n else 0
        return (own + freed[context] * lower) / totals[context]

    def perplexity(text: bytes) -> float:
        padded = bytes(ORDER - 1) + text
        return math.exp(-sum(math.log(chance(padded[i : i + ORDER])) for i in range(len(text))) / len(text))

    return perplexity


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    return ["".join(rng.choices("abcdé ", [9, 5, 3, 2, 1, 4], k=rng.randint(1, 300))) for _ in range(40)] + [None, ""]


def test_perplexities_match_a_plain_model(spark, texts):
    trusted = spark.createDataFrame([(t,) for t in texts[:20] + texts[-2:]], "text string").repartition(3)
    scored = [*texts, "zzz ☃", "ab" * 60_000]
    rows = [(i, t, "clash") for i, t in enumerate(scored)]
    docs = spark.createDataFrame(rows, "id int, text string, gram string").repartition(4)
    perplexity = plain_model([t.encode() for t in texts[:20]])
    model = quality.train(trusted, ORDER)
    for held in (quality.HELD_GRAMS, 0):
        got = {r.id: r.perplexity for r in quality.measure(docs, model, held).collect()}
        assert got == {i: pytest.approx(perplexity(t.encode())) if t else None for i, t in enumerate(scored)}
    assert quality.measure(docs.limit(0), model).count() == 0


def test_texts_without_a_model_or_an_id(spark, texts):
    docs = spark.createDataFrame([(1, "abc", "x"), (None, "abc", None), (1, None, "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(7, 1), (None, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels)
    assert sorted((r.perplexity or 0, r.kept) for r in judged.collect()) == [
        (0, False),
        (pytest.approx(256), True),
        (pytest.approx(256), True),
    ]
    assert quality.judge_quality(docs.limit(0), labels.limit(0)).count() == 0
