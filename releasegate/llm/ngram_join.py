"""Documents with nearly the same three-word shingles, by a prefix-tree join.

Two documents link when the Jaccard similarity of their shingle sets is at least 0.9.

1. Equal sets collapse to one representative.
2. Sets that similar differ in few shingles. Each set is dealt into one more part than
   two sets of its size may have differences, so linked sets have an equal part. Sets
   with an equal part form a group around one of them. No link can be missed.
3. A group's sets are put into one order of shingles, common ones first, and stored in
   a prefix tree. Walking down the tree counts, for all sets of the group at once, the
   shingles they share with the path; sets below a branch share that count. A branch
   is left when no set can reach the needed overlap with what remains below it, or when
   all that could are in the same class already.
4. Links make classes. A group reports at most one link for each set, as the others
   join nothing new.

A large group is cut into blocks, and two blocks at a time are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releasegate.llm.components import connected
from releasegate.llm.tables import saved, text_slices
from releasegate.llm.words import WordHashes, mixed, window_hashes

WIDTH = 3
SIMILARITY_PERCENT = 90
# Sizes up to this times the least one of a band are dealt into the same parts.
BAND_RATIO = 1.2
# Shingles of the sets that one task joins at a time are about twice this many.
BLOCK_SHINGLES = 300_000


def shingles(text: str | None, cache: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles. A text of fewer than three words
    is one shingle; a text without words has none."""
    words = cache.of((text or "").encode().lower().split())
    return np.unique(window_hashes(words, min(WIDTH, len(words)))) if len(words) else words


def _bands(size: int) -> Iterator[tuple[int, int]]:
    """Each band in which sets of ``size`` meet others, with its number of parts.

    A pair meets in the band of its larger set. Sets of at most ``b`` shingles that
    link differ in at most ``2 * b * (100 - t) / (100 + t)`` of them.
    """
    t = SIMILARITY_PERCENT
    bottom = t // (100 - t)  # Sets of up to this size link only with larger ones.
    while 100 * size >= t * (bottom + 1):
        top = int(bottom * BAND_RATIO) + 1
        if size <= top:
            yield top, 2 * top * (100 - t) // (100 + t) + 1
        bottom = top


def parts(hashes: np.ndarray) -> np.ndarray:
    """A key for each part of a set; equal parts of sets of similar size have equal keys."""
    keys = []
    for top, count in _bands(len(hashes)):
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, (hashes >> np.uint64(20)) % np.uint64(count), mixed(hashes))
        keys.append(mixed(sums + mixed(np.arange(count, dtype=np.uint64) + np.uint64(top << 32))))
    return np.concatenate(keys or [hashes[:0]]).view(np.int64)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in text_slices(batches, "text"):
        sets = [shingles(text, cache) for text in batch.column("text").to_pylist()]
        keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(map(parts, sets), pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "parts"],
        )


def classes(sets: list[np.ndarray]) -> np.ndarray:
    """For each of some sets of distinct values, the first set of its class."""
    count, t = len(sets), SIMILARITY_PERCENT
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(count), sizes)
    _, found, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ranks = np.empty(len(times), np.int64)
    ranks[np.argsort(-times, kind="stable")] = np.arange(len(times))
    found = ranks[found]
    by_value = np.argsort(found, kind="stable")
    holders, ends = owners[by_value], np.cumsum(np.sort(times)[::-1])
    starts = ends - np.sort(times)[::-1]

    # The tree: sets in order, and how many leading values each shares with the one before.
    paths = [np.sort(part) for part in np.split(found, np.cumsum(sizes)[:-1])]
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    shared = np.zeros(count, np.int64)
    for place in range(1, count):
        a, b = paths[order[place - 1]], paths[order[place]]
        least = min(len(a), len(b))
        differs = a[:least] != b[:least]
        shared[place] = differs.argmax() if differs.any() else least

    order, label = np.array(order), np.arange(count)
    branches = [(0, count, 0, np.zeros(count, np.int64))]
    while branches:
        first, last, depth, overlap = branches.pop()
        below = order[first:last]
        path = paths[below[0]]
        end = int(shared[first + 1 : last].min()) if last - first > 1 else len(path)
        if end > depth:
            values = path[depth:end]
            lengths = ends[values] - starts[values]
            places = np.arange(lengths.sum()) + np.repeat(starts[values] - np.cumsum(lengths) + lengths, lengths)
            overlap = overlap + np.bincount(holders[places], minlength=count)
        most = overlap + np.minimum(sizes[below].max() - end, sizes - overlap)
        able = np.flatnonzero((100 + t) * most >= t * (sizes[below].min() + sizes))
        inside = label[below]
        if (label[able] == inside[0]).all() and (inside == inside[0]).all():
            continue
        if last - first == 1:
            joined = np.unique(np.append(label[able], inside))
            label[np.isin(label, joined)] = joined[0]
            continue
        cuts = [first, *(np.flatnonzero(shared[first + 1 : last] == end) + first + 1).tolist(), last]
        branches += [(a, b, end, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return label


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that make the classes of each group; a group's rows follow each other."""
    cache = WordHashes()
    columns = ("centre", "low", "high", "rep", "text")
    rows = (row for batch in text_slices(batches, "text") for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
    for _, group in groupby(rows, key=lambda row: row[:3]):
        reps, sets = zip(*((rep, shingles(text, cache)) for *_, rep, text in group), strict=True)
        links = [(reps[first], rep) for first, rep in zip(classes(list(sets)).tolist(), reps, strict=True) if reps[first] != rep]
        yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _groups(sets: DataFrame) -> DataFrame:
    """``centre``, ``rep`` and ``size`` of the sets that have an equal part with others.
    The centre of those with one equal part is the set that comes first in a fixed
    random order, so sets with several equal parts mostly meet around the same one."""
    rows = sets.select("rep", "size", F.explode("parts").alias("part"))
    in_order = Window.partitionBy("part").orderBy(F.xxhash64("rep"), "rep")
    centred = rows.select("rep", "size", F.first(F.struct("rep", "size")).over(in_order).alias("centre")).where("centre.rep <> rep")
    members = centred.select(F.col("centre.rep").alias("centre"), F.explode(F.array("centre", F.struct("rep", "size"))).alias("member"))
    return members.select("centre", "member.*").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Class of every document of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest doc_id reachable over links, itself included). Other columns are ignored.
    A text that is null or has no words has no shingles and is linked with nothing.
    Rows that repeat a doc_id with the same text get equal results. An empty table
    gives an empty result. A null doc_id comes back with the class of its equal sets
    or null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = saved(docs.mapInArrow(_features, "doc_id long, n_shingles long, set_key binary, parts array<long>"), "features")
    some = features.where("set_key is not null and doc_id is not null")
    sets = some.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"), F.first("parts").alias("parts"), F.count("*").alias("copies"))
    groups = saved(_groups(sets), "groups")

    blocks = groups.groupBy("centre").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    dealt = groups.join(blocks, "centre").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    paired = dealt.select("centre", "rep", "block", F.explode(others).alias("other"))
    keys = ["centre", "low", "high"]
    links = (
        paired.select("centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "rep")
        .join(docs.withColumnRenamed("doc_id", "rep").hint("merge"), "rep").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_joined, "a long, b long")
    )
    found = connected(links)
    smallest = found.join(found.groupBy("root").agg(F.min("node").alias("component_id")), "root").select(F.col("node").alias("rep"), "component_id")
    grouped = (
        some.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")).join(smallest, "rep", "left")
        .where("copies > 1 or component_id is not null").select("set_key", F.coalesce("component_id", "rep").alias("component_id"))
    )
    return features.join(grouped, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
