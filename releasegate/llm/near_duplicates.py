"""Near-duplicate documents by circulant MinHash.

A document is its set of distinct five-word shingles. Two documents are linked
when the Jaccard similarity of their sets is at least 0.75, and a class is a
set of documents connected by links.

1. Every set gets a 384-coordinate signature from two permutations of the
   32-bit integers: one scatters the shingles, the other, shifted circularly by
   0, 1, 2, ..., gives each coordinate's minimum.
2. Equal sets collapse to one representative, so copies cost nothing further.
3. Four coordinates make a band, for a third of the signature. Representatives
   that agree on a band share a bucket. At similarity 0.75 a pair misses all 32
   buckets once in 200,000.
4. A bucket is not expanded into its pairs. Its best connected member is
   compared with the others first, which joins a group of copies by as many
   comparisons as it has members. After that only members of different classes
   are compared, by signature and inside the tasks; a very large bucket is cut
   into blocks for that. Only pairs with similar signatures leave a task.
5. Every link is confirmed on the full shingle sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.components import connected
from releasegate.llm.tables import saved, text_slices
from releasegate.llm.words import WordHashes, window_hashes

WIDTH = 5
SIMILARITY_PERCENT = 75
COORDINATES = 384
# The two permutations: one scatters the shingles, the other is shifted circularly.
SCATTER = (0x7FEB352D, 0x846CA68B)
CIRCULANT = (0x21F0AAAD, 0xD35A2D97)
ROWS_PER_BAND = 4
BANDS = 32
# Coordinates two signatures must share before full sets are compared. A pair
# at the threshold shares 288, with a standard deviation of 8.5.
LEAST_SHARED = 254
# Documents that are compared with one centre by one task.
GROUP_ROWS = 256
# Members of a bucket that are compared with each other at a time.
BLOCK_ROWS = 1024


def shingles(text: str | None, cache: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles. A text of fewer than five
    words is one shingle; a text without words has none."""
    words = cache.of((text or "").encode().lower().split())
    return np.unique(window_hashes(words, min(WIDTH, len(words)))) if len(words) else words


def _permuted(values: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit integers, told by two odd factors, applied in place."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(factors[0])
    values ^= values >> np.uint32(15)
    values *= np.uint32(factors[1])
    values ^= values >> np.uint32(16)
    return values


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of each coordinate's minimum, as one int64 for a band."""
    first = _permuted((hashes >> np.uint64(32)).astype(np.uint32), SCATTER)
    shifts = np.arange(COORDINATES, dtype=np.uint32)[:, None]
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(first), 512):
        np.minimum(least, _permuted(first[None, start : start + 512] - shifts, CIRCULANT).min(axis=1), out=least)
    return least.astype(np.uint16).view(np.int64)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in text_slices(batches, "text"):
        counts, keys, bands = [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text, cache)
            counts.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _lanes(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint16).reshape(-1, COORDINATES)


def _close(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Members of one bucket, or of two blocks of it, that are in different
    classes and have similar signatures. A pair is told by its first bucket."""
    signatures = _lanes(group["bands"].combine_chunks())
    rep, size, root, block = (group[x].to_numpy() for x in ("rep", "size", "root", "block"))
    band, low, high = (group[x][0].as_py() for x in ("band", "low", "high"))
    first = np.flatnonzero(block == low)
    left, right = [], []
    for place, i in enumerate(first):
        others = first[place + 1 :] if low == high else np.flatnonzero(block == high)
        fits = (root[others] != root[i]) & (100 * np.minimum(size[others], size[i]) >= SIMILARITY_PERCENT * np.maximum(size[others], size[i]))
        others = others[fits]
        equal = signatures[others] == signatures[i]
        enough = equal.sum(axis=1) >= LEAST_SHARED
        bands = equal[enough, : band * ROWS_PER_BAND].reshape(int(enough.sum()), band, ROWS_PER_BAND)
        others = others[enough][~bands.all(axis=2).any(axis=1)]
        left.append(np.full(len(others), rep[i]))
        right.append(rep[others])
    return np.concatenate(left or [rep[:0]]), np.concatenate(right or [rep[:0]])


def _close_in_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_close`` for each run of rows with the same bucket and blocks."""
    keys, rest = ("band", "bucket", "low", "high"), None
    for batch in chain(batches, [None]):
        parts = [*([rest] if rest else []), *([pa.Table.from_batches([batch])] if batch else [])]
        if not parts:
            continue
        rows = pa.concat_tables(parts)
        values = [rows[x].to_numpy() for x in keys]
        cuts = [0, *(np.flatnonzero(np.logical_or.reduce([x[1:] != x[:-1] for x in values])) + 1).tolist(), len(rows)]
        # The last run may go on in the next batch.
        rest = rows.slice(cuts[-2]) if batch is not None else None
        found = [_close(rows.slice(a, b - a)) for a, b in pairwise(cuts[:-1] if batch is not None else cuts) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the centre that precedes it in the same group."""
    cache, group, centre = WordHashes(), None, None
    for batch in text_slices(batches, "text"):
        pairs = []
        for a, part, b, text in zip(*(batch.column(x).to_pylist() for x in ("a", "part", "b", "text")), strict=True):
            found = shingles(text, cache)
            if b is None:
                group, centre = (a, part), found
            elif group == (a, part):
                both = len(np.intersect1d(centre, found, assume_unique=True))
                if 100 * both >= SIMILARITY_PERCENT * (len(centre) + len(found) - both):
                    pairs.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    # A centre with very many partners is repeated, so that no task gets them all.
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    members = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), "b", F.col("b").alias("doc_id"))
    centres = parts.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("b"), F.col("a").alias("doc_id"))
    return (
        members.unionByName(centres)
        .join(texts, "doc_id")
        .select("a", "part", "b", "text")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
        .mapInArrow(_confirmed, "a long, b long")
    )


def _across_classes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of similar signatures in the same bucket but different classes, of
    ``members (band, bucket, members, rep, size, root)``."""
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    dealt = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
    paired = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    keys = ["band", "bucket", "low", "high"]
    return (
        paired.select("band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "rep", "size", "root")
        .join(sets.select("rep", "bands"), "rep")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_close_in_buckets, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every document of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest doc_id reachable over links, itself included) and ``kept`` (it is
    that document). Other columns of ``docs`` are ignored. A text that is null
    or has no words has no shingles and is linked with nothing. Rows that
    repeat a doc_id with the same text get equal results. An empty table gives
    an empty result. A null doc_id comes back with the class of its equal sets
    or null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = saved(docs.mapInArrow(_features, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "features")
    sets = saved(
        features.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.count("*").alias("copies")),
        "sets",
    )
    rows = sets.select("rep", "size", F.posexplode(F.slice("bands", 1, BANDS)).alias("band", "bucket"))
    crowded = rows.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(rows.join(crowded, ["band", "bucket"]), "buckets")

    # Later steps need the texts of these members only. They are found by a
    # merge join at every size: the ids grow with the corpus.
    texts = saved(docs.join(shared.select(F.col("rep").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi"), "texts")

    # The member that shares most buckets with others is the likely original of
    # a group of edited copies; all of them are compared with it.
    degrees = shared.groupBy("rep").agg(F.sum("members").alias("degree"))
    centres = shared.join(degrees, "rep").groupBy("band", "bucket").agg(F.max_by("rep", F.struct("degree", "rep")).alias("a"))
    first = shared.join(centres, ["band", "bucket"]).where("a <> rep").select("a", F.col("rep").alias("b")).distinct()
    stars = saved(_links(saved(first, "pairs"), texts), "links")
    classes = connected(stars)

    # What is left to find are links between members of different classes.
    labelled = shared.join(classes.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    mixed = labelled.groupBy("band", "bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    rest = saved(_across_classes(labelled.join(mixed.select("band", "bucket"), ["band", "bucket"]), sets), "pairs")
    classes = connected(stars.unionByName(_links(rest, texts)))

    smallest = classes.join(classes.groupBy("root").agg(F.min("node").alias("component_id")), "root").select(F.col("node").alias("rep"), "component_id")
    grouped = (
        sets.join(smallest, "rep", "left")
        .where("copies > 1 or component_id is not null")
        .select("set_key", F.coalesce("component_id", "rep").alias("component_id"))
    )
    component = F.coalesce("component_id", "doc_id")
    return features.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their class, with all columns. Null texts and
    those without words are each a class; a repeated row stays with its repeats."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
