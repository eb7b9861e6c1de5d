"""Reading inputs, saving shared intermediate tables and slicing Arrow batches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from releasegate.session import checkpoint_dir

# Bytes of text that a task holds as Python objects at a time.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A folder that every executor and the driver can reach.

    It is the session's checkpoint folder. A local session without one gets a
    new temporary folder; a cluster without one is refused, since files written
    to one machine's disk can't be read by the others.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: it is computed once,
    and a lost executor costs no more than the tasks it was running."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``limit`` bytes of
    ``column`` each; a row that is longer comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def filtered(docs: DataFrame, decide: Callable[[], Callable[[list[str | None]], list[bool]]]) -> DataFrame:
    """Rows of ``docs`` whose ``text`` passes, with all their columns.

    ``decide`` is called once in each task and returns the function that judges
    a list of texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = decide()
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(judge(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """The content of a vocabulary file, a few MB, for all tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
