"""Exact top-k search by inner product over a vector-approximation file.

1. Every component is approximated by one of 16 cells, half a byte, and every vector
   keeps the exact length of what the cells leave out. This file is a sixteenth of the
   vectors' size or less, and it alone is dealt out and scanned.
2. A scan finds the vectors whose cells match a query best. Their exact vectors are
   read, and their scores set what a better one has to reach.
3. A second scan names the vectors whose bound still reaches it. Only those are read
   too, so the result is certain and most vectors are never read.

Queries and candidates are dealt into blocks, and each pair of blocks is one
group of bounded size. Equal vectors are searched once: only the k + 1 smallest
ids of a vector can appear in an answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releasegate.llm.tables import saved

CELLS = 16
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
QUERIES_AT_ONCE = 128


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class Cells:
    """Equal cells for each dimension of whole-number vectors."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.dims = low, len(low)
        self.width = -(-(high - low + 1) // CELLS)

    def pack(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two cells in each byte, and the length of what they leave out."""
        cells = np.clip((vectors - self.low) // self.width, 0, CELLS - 1).astype(np.uint8)
        left_out = np.linalg.norm(vectors - self._centres(cells), axis=1)
        even = np.pad(cells, ((0, 0), (0, self.dims % 2)))
        return even[:, ::2] << 4 | even[:, 1::2], left_out

    def _centres(self, cells: np.ndarray) -> np.ndarray:
        return self.low + cells * self.width + (self.width - 1) / 2

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Centres of packed cells."""
        return self._centres(np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1)[:, : self.dims])


def bounds(centres: np.ndarray, left_out: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The most that each query's exact score with each vector can be."""
    sizes = np.linalg.norm(queries, axis=1)[:, None]
    # What the cells leave out adds at most its length times the query's. The rest is
    # room for rounding.
    return queries @ centres.T + sizes * (left_out + 1e-9 * np.linalg.norm(centres, axis=1)) + 1e-6


def _approximated(candidates: DataFrame, cells: Cells) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, left_out = cells.pack(_matrix(batch.column("vector"), cells.dims))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(left_out)], ["vec_id", "cells", "left_out"])

    return candidates.select("vec_id", "vector").mapInArrow(run, "vec_id long, cells binary, left_out double")


def _scan(file: DataFrame, queries: DataFrame, cells: Cells, blocks: tuple[int, int], best: int | None) -> DataFrame:
    """Pairs ``(query, vec_id)`` worth reading: for each query the ``best`` of every block,
    or else all whose bound reaches the query's ``needed`` score."""
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = file.select(dealt("vec_id", blocks[0]).alias("block"), every(blocks[1]).alias("query_block"), "vec_id", "cells", "left_out")
    right = queries.select(every(blocks[0]).alias("block"), dealt("query", blocks[1]).alias("query_block"), "query", "wanted", "needed")
    schema = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("bound", pa.float64())])

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(candidates) or not len(asked):
            return schema.empty_table()
        packed = np.frombuffer(b"".join(candidates["cells"].to_pylist()), np.uint8).reshape(len(candidates), -1)
        centres, left_out, ids = cells.unpack(packed), candidates["left_out"].to_numpy(), candidates["vec_id"].to_numpy()
        names, wanted, needed = asked["query"].to_numpy(), _matrix(asked["wanted"], cells.dims).astype(np.float64), asked["needed"].to_numpy()
        parts = []
        for start in range(0, len(names), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            most = bounds(centres, left_out, wanted[some])
            if best is None:
                query, place = np.nonzero(most >= needed[some, None])
            else:
                place = np.argpartition(-most, min(best, len(ids)) - 1, axis=1)[:, :best]
                query, place = np.repeat(np.arange(len(place)), place.shape[1]), place.ravel()
            parts.append(pa.table([names[some][query], ids[place], most[query, place]], schema=schema))
        return pa.concat_tables(parts)

    grid = ["block", "query_block"]
    return left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(search, "query long, vec_id long, bound double")


def _scores(pairs: DataFrame, candidates: DataFrame, queries: DataFrame, dims: int) -> DataFrame:
    """Exact scores of ``pairs (query, vec_id)``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ij,ij->i", _matrix(batch.column("vector"), dims), _matrix(batch.column("wanted"), dims))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("vec_id"), pa.array(scores)], ["query", "vec_id", "score"])

    read = pairs.select("query", "vec_id").join(candidates.select("vec_id", "vector"), "vec_id").join(queries.select("query", "wanted"), "query")
    return read.select("query", "vec_id", "vector", "wanted").mapInArrow(run, "query long, vec_id long, score long")


def top_k(embeddings: DataFrame, queries_every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of every row of ``embeddings (vec_id, embedding)``
    whose id is divisible by ``queries_every``, among all other rows.

    Components become ``floor(scale * x)``, and a score is the inner product of
    those integers; the shorter of two vectors is filled up with zeros. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    vec_id. A vector that is null or holds a null, infinite or undefined
    component takes no part, nor does a null vec_id. Repeated rows count once.
    Other columns are ignored.
    """
    odd = F.exists("embedding", lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == math.inf))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = embeddings.where("vec_id is not null and embedding is not null").where(~odd).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    vectors = vectors.select("vec_id", "vector", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    key = ["h1", "h2"]
    first = Window.partitionBy(*key).orderBy("vec_id")
    distinct = saved(vectors.withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1).dropDuplicates(["vec_id"]), "vectors")
    candidates = distinct.where("place = 1").select(*key, "vec_id", "vector")
    asked = vectors.where(F.col("vec_id") % queries_every == 0).select("vec_id", *key).distinct()
    queries = candidates.join(asked.select(*key).distinct(), key, "left_semi")

    ranges = candidates.select(F.posexplode("vector").alias("place", "c")).groupBy("place").agg(F.min("c").alias("low"), F.max("c").alias("high")).orderBy("place").collect()
    cells = Cells(*(np.array([row[x] for row in ranges], np.int64) for x in ("low", "high")))
    file = saved(_approximated(candidates, cells), "cells")
    queries = saved(queries.select(F.col("vec_id").alias("query"), F.col("vector").alias("wanted"), F.lit(0.0).alias("needed")), "queries")
    blocks = max(1, -(-file.count() // CANDIDATE_BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    # One more than k, since the query's own vector may be among them.
    best = lambda order: Window.partitionBy("query").orderBy(F.desc(order), "vec_id")
    limited = lambda df, n, order="score": df.withColumn("rank", F.row_number().over(best(order))).where(F.col("rank") <= n)
    nearest = limited(_scan(file, queries, cells, blocks, k + 1), k + 1, "bound")
    reached = _scores(nearest, candidates, queries, cells.dims).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    needed = F.when(F.col("n") > k, F.col("least").cast("double")).otherwise(F.lit(float("-inf")))
    sure = saved(queries.drop("needed").join(reached.select("query", needed.alias("needed")), "query"), "needed")
    found = _scores(_scan(file, sure, cells, blocks, None), candidates, queries, cells.dims)

    # Back from distinct vectors to ids.
    copies = distinct.select(*key, F.col("vec_id").alias("copy"))
    names = candidates.select(*key, "vec_id")
    answers = limited(found, k + 1).join(names, "vec_id").join(copies, key).select("query", F.col("copy").alias("vec_id"), "score")
    answers = limited(answers, k + 1).drop("rank")
    ids = asked.join(names.withColumnRenamed("vec_id", "query"), key).select("query", F.col("vec_id").alias("query_id"))
    mine = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        ids.join(answers, "query")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(mine))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
