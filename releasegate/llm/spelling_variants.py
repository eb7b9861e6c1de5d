"""Spelling variants: words that differ from a much more frequent one by one letter.

Words are joined over grams of variable length:

1. Grams of 2 to 8 characters are counted over all words. The dictionary keeps the
   frequent ones.
2. A word is cut into the grams that start at each of its characters. A gram grows
   while the dictionary holds it, so lists of words that share a gram stay short.
3. One edit changes only the grams that cover its place. The most that any edit of a
   word can change bounds how many lists must be searched: a near word shares at least
   one of that many rarest grams and one more.
4. The words of a list are compared, and those one edit apart are near.

Pairs of words are compared by the greater length of the two. A gram is at most one
character shorter than that, so an edit never changes all of them. A list thus holds
either a gram too rare for the dictionary, or words that differ in few characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import saved, text_slices

RUN = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A form is at least this many times as frequent as its variants.
FORM_RATIO = 5
LONGEST_GRAM = 8
# A gram is frequent from this count on, and from this share of all places where a
# gram can start: the dictionary has at most 65,536 grams of each length.
LEAST_FREQUENT = 64
MOST_GRAMS = 65_536
# Words a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
# Characters compared at a time.
COMPARED = 4 << 20


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters in ``docs (text)``, where
    only A to Z are lower-cased. Null texts have no words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(RUN.findall((text or "").encode().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield _columns(word=counts, n=counts.values())
                counts = Counter()
        yield _columns(word=counts, n=counts.values())

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(**values: Iterable) -> pa.RecordBatch:
    types = {"n": pa.int64(), "near_n": pa.int64(), "cell": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.string())) for k, v in values.items()], list(values))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary of all ``words (word)``, with counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for word in batch.column("word").to_pylist():
                marked = f"<{word}>"
                for start in range(len(marked) - 1):
                    counts.update(marked[start:end] for end in range(start + 2, min(start + LONGEST_GRAM, len(marked)) + 1))
            yield _columns(gram=counts, n=counts.values())

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    least = max(LEAST_FREQUENT, -(-places // MOST_GRAMS))
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row["gram"]: row["n"] for row in grams.where(F.col("n") >= least).collect()}


def searched_grams(word: str, longest: int, frequent: dict[str, int]) -> set[str]:
    """The grams of ``word`` of which every near word shares at least one, when the
    longer of the two has ``longest`` characters."""
    marked, grams = f"<{word}>", []
    covering = [0] * (len(marked) + 1)
    for start in range(len(marked) - 1):
        end = start + 2
        while end < len(marked) and end - start < longest - 1 and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
        for place in range(start, end):
            covering[place] += 1
    affected = max(covering[1:-2])
    return set(sorted(grams, key=lambda gram: (frequent.get(gram, 0), gram))[: affected + 1])


def _near(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart, in both orders; one of the two has ``longest`` characters."""
    left, right = [], []
    codes, lengths = words.view(np.uint32).reshape(len(words), -1), np.char.str_len(words)
    long, short = np.flatnonzero(lengths == longest), np.flatnonzero(lengths == longest - 1)
    step = max(1, COMPARED // (len(lengths) * longest))
    for start in range(0, len(long), step):
        some = long[start : start + step]
        here = codes[some, None, :longest]
        equal = (here == codes[None, long, :longest]).sum(axis=2) == longest - 1
        # The missing character lies where equal beginnings and equal ends meet.
        same_start = here[..., :-1] == codes[None, short, : longest - 1]
        same_end = here[..., 1:] == codes[None, short, : longest - 1]
        split = np.where(same_start.all(axis=2), longest - 1, same_start.argmin(axis=2))
        after = np.arange(longest - 1) >= split[..., None]
        shorter = (same_end | ~after).all(axis=2)
        (a, b), (c, d) = np.nonzero(equal), np.nonzero(shorter)
        left += [some[a], some[c], short[d]]
        right += [long[b], short[d], some[c]]
    return np.concatenate(left or [long]), np.concatenate(right or [long])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among the rows of each list; a list's rows follow each other."""
    rest: list[pa.RecordBatch] = []

    def pairs(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        words, cells, n = table["word"].to_numpy(), table["cell"].to_numpy(), table["n"].to_numpy()
        keys = table["gram"].combine_chunks().dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1])) + 1
        cuts = np.concatenate([[0], cuts, [len(words)] if last else []]).astype(int)
        left, right = [cuts[:0]], [cuts[:0]]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end - start > 1:
                a, b = _near(words[start:end].astype(str), int(cells[start]))
                left.append(a + start)
                right.append(b + start)
        a, b = np.concatenate(left), np.concatenate(right)
        return _columns(word=words[a], n=n[a], near=words[b], near_n=n[b]), table.slice(int(cuts[-1]))

    for batch in batches:
        if batch.num_rows:
            found, left_over = pairs(pa.Table.from_batches([*rest, batch]), last=False)
            rest = left_over.to_batches()
            yield found
    if rest:
        yield pairs(pa.Table.from_batches(rest), last=True)[0]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words (word, n)`` that one inserted, deleted or replaced
    character makes equal, in both orders: ``word``, ``n``, ``near``, ``near_n``.
    Words have at least two characters and occur once."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (longest, gram, word, n)
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True)
                for longest in (len(word), len(word) + 1)
                for gram in searched_grams(word, longest, frequent.value)
            ]
            yield _columns(**dict(zip(("cell", "gram", "word", "n"), zip(*rows, strict=True), strict=True))) if rows else _columns(cell=[], gram=[], word=[], n=[])

    lists = words.select("word", "n").mapInArrow(listed, "cell int, gram string, word string, n long")
    return (
        lists.repartition("cell", "gram").sortWithinPartitions("cell", "gram")
        .mapInArrow(_compared, "word string, n long, near string, near_n long").distinct()
    )


def variant_groups(counts: DataFrame) -> DataFrame:
    """The form each of the words ``counts (word, n)`` is a variant of.

    Returns ``word``, ``n``, ``n_near`` (how many words are near), ``form`` (the most
    frequent near word, of equally frequent ones the first in code-point order, if it
    is at least five times as frequent; else null), ``form_n`` and ``root`` (reached by
    following forms). Words that are null, have fewer than six characters or occur
    fewer than five times take no part; counts of a repeated word are added. An empty
    table gives an empty result.
    """
    words = counts.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    words = saved(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.rank")).alias("near_n"))
    accepted = F.col("near_n") >= FORM_RATIO * F.col("n")
    forms = saved(found.select("word", "n", "n_near", F.when(accepted, F.col("near")).alias("form"), F.when(accepted, F.col("near_n")).alias("form_n")), "forms")

    # Each step doubles the forms followed; counts grow fivefold along a chain, so it is short.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
