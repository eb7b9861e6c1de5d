"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from releasegate.llm import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    # A low limit makes grams of every length frequent in a small table.
    monkeypatch.setattr(spelling_variants, "LEAST_FREQUENT", 3)
    rng = random.Random(3)
    words = {"".join(rng.choices(["he", "an", "t", "é", "tion", "a"], k=rng.randint(3, 7))) for _ in range(150)}
    for word in sorted(words):
        for _ in range(3):
            place = rng.randrange(len(word) + 1)
            words.add(word[:place] + rng.choice(["", "e", "ÿ", "t"]) + word[place + rng.randint(0, 1) :])
    counts = {w: rng.choice([1, 5, 6, 30, 150, 800]) for w in sorted(words) if w}
    rows = [*counts.items(), (None, 9), (sorted(counts)[0], 7)]
    counts[sorted(counts)[0]] += 7
    found = spelling_variants.variant_groups(spark.createDataFrame(rows, "word string, n long"))
    assert len(found.columns) == 6
    assert Counter(map(tuple, found.collect())) == Counter(_expected(counts))


def test_words_of_odd_texts(spark):
    texts = ["Straße ÀÉ hello-HELLO", None, "", "123 日本", "hello", "hello", "x" * 300_000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    counts = {row["word"]: row["n"] for row in spelling_variants.word_counts(docs).collect()}
    assert counts == {"straße": 1, "ÀÉ": 1, "hello": 4, "x" * 300_000: 1}


def test_no_words(spark):
    assert spelling_variants.variant_groups(spark.createDataFrame([], "word string, n long")).collect() == []
