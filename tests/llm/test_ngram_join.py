"""The prefix-tree join against all pairs of sets."""

import random

import numpy as np
import pytest

from releasegate.llm import ngram_join


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def _classes(sets: dict[int, frozenset]) -> dict[int, int]:
    """Smallest id of every id's class, by comparing all pairs."""
    root = {i: i for i in sets}
    for i, a in sorted(sets.items()):
        for j, b in sorted(sets.items()):
            if i < j and a and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def _edited(text: str, rng: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def _texts(rng: random.Random) -> list[str | None]:
    texts: list[str | None] = [None, "", "  \n", "one", "One", "two words", "TWO words", "a b c", "a b c"]
    for length in (12, 13, 30, 90, 250):
        base = " ".join(f"v{rng.randrange(40 if length == 30 else 10**6)}" for _ in range(length))
        texts += [_edited(base, rng, rng.randint(0, 1 + length // 40)) for _ in range(25)]
        texts += [f"{base} x{i}" for i in range(3)] + [f"x{i} {base}" for i in range(3)]
    return texts


@pytest.mark.parametrize("block", [ngram_join.BLOCK_SHINGLES, 700])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    texts = _texts(random.Random(8))
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = ngram_join.similar_documents(spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, centre string")).collect()
    sets = {i: _shingles(text) for i, text in enumerate(texts)}
    expected = {(i, len(sets[i]), low) for i, low in _classes(sets).items()}
    assert len(found) == len(rows) + 1 and {tuple(row) for row in found} == expected
    assert 10 < len({row.component_id for row in found}) < 120


def test_linked_sets_have_an_equal_part():
    rng = np.random.default_rng(2)
    for size in [*range(9, 60), 133, 500, 2000]:
        for _ in range(10):
            larger = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            gone = rng.integers(0, size // 10 + 1)
            kept = larger[gone:]
            # As many new values as the limit of similarity still allows.
            new = rng.integers(0, 2**63, max(0, (100 * len(kept) - 90 * size) // 90), dtype=np.uint64)
            other = np.unique(np.concatenate([kept, new]))
            if 100 * len(kept) >= 90 * (len(larger) + len(other) - len(kept)):
                assert np.intersect1d(ngram_join.parts(larger), ngram_join.parts(other)).size


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
